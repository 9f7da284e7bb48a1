"""Spark jobs. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

Jobs that also write files accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
