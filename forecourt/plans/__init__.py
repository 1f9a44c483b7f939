"""Batch jobs. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Jobs that write tables, models or reports also accept ``out_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
