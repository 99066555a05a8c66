"""Structured Streaming jobs. Each owns its checkpoint and output tables."""
