"""Column expressions for partition keys and calendar dates (no Python UDFs)."""
