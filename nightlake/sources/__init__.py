"""Where batches come from: relational tables (JDBC or files), CSV and JSON records."""
