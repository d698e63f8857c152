"""Batch jobs. Each takes a SparkSession and the path to the raw sheets, and returns a DataFrame.

Jobs that write tables take a `target` path, which defaults to a new directory under
`spark.checkpoint.dir`.
"""
