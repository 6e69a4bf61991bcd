"""Batch and streaming monitoring of money transfers on Apache Spark."""
