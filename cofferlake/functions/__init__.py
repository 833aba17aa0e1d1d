"""Column expressions shared by every layer. All use built-in Spark functions, with no Python UDFs."""
