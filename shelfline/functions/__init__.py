"""Column expressions used by every job; all are built-in Spark expressions (no Python UDFs)."""
