"""Spark jobs. Each takes a session and its input tables, usually a data folder, and returns a DataFrame.

Jobs that write output also take ``output_dir``. They write to named subfolders of it, or of a new
folder in ``spark.checkpoint.dir`` if it is omitted. A ``.sql`` file next to a job holds the equivalent
DuckDB query, and the tests check that both produce the same result.
"""
