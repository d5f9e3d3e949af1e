"""Column expressions shared by the models: all built-in Spark functions, no Python UDFs."""
