"""Models that are fitted on Spark and applied as joins and column expressions."""
