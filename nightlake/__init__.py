"""nightlake: nightly incremental loads of operational tables into a day-partitioned lake.

Each load takes the rows a source table changed in a two-day window, cleans its text,
stamps a load time, conforms the columns to a column dictionary, encrypts personal data
column by column with AES-256-GCM under keys stored in a separate key table, and appends
the result to a lake table partitioned by load date.  On top of single loads the package
offers multi-table runs, backfills, streaming loads, SQL models, data-quality checks and
load reports.  Everything is expressed with the Spark DataFrame and SQL APIs.
"""

__version__ = "0.1.0"
