"""Predefined pipelines that run on a directory of Parquet dumps.

Every plan is a public function that takes ``(spark, data_dir)`` and returns a DataFrame. A ``NAME_SQL``
constant next to a function ``name`` holds the equivalent DuckDB query, and the tests compare their results.
Plans that write data use a new directory under ``spark.checkpoint.dir``, so they are safe to try.
"""
