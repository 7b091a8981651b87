"""Scoring with and inspecting a saved model."""
