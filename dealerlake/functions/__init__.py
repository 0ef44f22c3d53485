"""Column helpers. Everything here builds native Spark expressions (no Python UDFs)."""
