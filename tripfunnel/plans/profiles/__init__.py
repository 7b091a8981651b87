"""Feature profiling and data quality checks to run before training."""
