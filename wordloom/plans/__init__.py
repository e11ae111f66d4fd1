"""Job entry points. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` package holds DuckDB reference queries for many of the jobs,
which the tests use to verify their results.
"""
