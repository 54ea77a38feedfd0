"""Column expressions. All of them are built from Spark functions and read no data themselves."""
