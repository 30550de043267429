"""Load plans: one table and run, many runs in one pass, all tables of a database."""
