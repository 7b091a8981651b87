"""Evaluation and calibration of the scores logged by served models."""
