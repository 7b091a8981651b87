"""Results updated incrementally as batches arrive from Structured Streaming or a scheduler."""
