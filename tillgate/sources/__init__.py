"""Readers and writers for Parquet dumps, CSV files, uploaded CSV text, landed responses and the table store."""
