"""Data quality utilities: cleaning, validation rules, scorers, quality gates and profiling."""
