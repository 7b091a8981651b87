"""Training, scoring, explainability and calibration for the booking model."""
