"""General-purpose DataFrame operators that give exact results and balanced partitions under heavy key skew."""
