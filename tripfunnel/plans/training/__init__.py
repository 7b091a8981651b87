"""Booking model training and experiments."""
