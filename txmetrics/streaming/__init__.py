"""Structured Streaming jobs.

`start_*` functions take a stream and `StreamSettings` and return the running query. Functions that
take `(spark, data_dir)` replay a table from `data_dir` through such a job and return its output.
"""
