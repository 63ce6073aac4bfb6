"""Row-level column expressions for trips, using only built-in Spark functions."""
