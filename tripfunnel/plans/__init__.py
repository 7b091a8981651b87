"""Job definitions: functions that take a SparkSession and a data directory and return a DataFrame.

Each subpackage defines its jobs in ``jobs.py``. The ``.sql`` files next to it are DuckDB reference
implementations, which the tests compare the job results against.
"""
