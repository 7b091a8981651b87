"""Feature generation and maintenance."""
