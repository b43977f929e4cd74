"""Column expressions composed from Spark built-in functions, with no Python UDFs."""
