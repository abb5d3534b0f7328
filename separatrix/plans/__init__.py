"""Predefined jobs that run on the tables in ``separatrix.sources.tables``.

Each job takes a Spark session and the input directory, and returns its result. Jobs that write
tables also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

A ``.sql`` file next to a job holds the equivalent DuckDB query. The tests compare their results.
"""
