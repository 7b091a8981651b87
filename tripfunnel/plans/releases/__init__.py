"""Model deployment: releasing a model with its calibration, and promoting better models."""
