"""Where batches go: the day-partitioned lake tables, their key tables and staging."""
