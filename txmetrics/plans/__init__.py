"""Batch jobs, grouped by domain.

Each module has two layers. Transformations, named with a verb, take and return DataFrames and
accept thresholds, reference times and paths as arguments. Entry points with the signature
`(spark, data_dir)` run them with default settings on the tables in a data directory.
"""
