"""Readers for input tables and storage for results, on any Spark-supported file system."""
