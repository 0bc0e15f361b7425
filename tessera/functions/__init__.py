"""Column expressions built from Spark's native functions."""
