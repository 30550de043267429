"""The data team's jobs over the identity and account databases.

Each job takes ``(spark, source_dir)``: the folder holding the source tables and the three
control tables (column dictionary, source catalog, ingest config).  Jobs that write use a
fresh folder under the session's shared checkpoint directory and return the rows they
produced as a DataFrame.
"""
