"""Streaming updates of events, features, scores and aggregates."""
