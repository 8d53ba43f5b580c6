"""Batch jobs, composed from the operators.

Jobs that read a data directory take ``(spark, data_dir)`` and return their result. Those that
publish tables also take ``out_dir``; without it the tables last only as long as the Spark
application. The ``*_sql`` modules hold DuckDB reference queries used to test the non-approximate
jobs.
"""
