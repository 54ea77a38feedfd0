"""Batch jobs. Each job updates the store in a single commit and is safe to rerun after an interruption."""
