"""Structured Streaming jobs over the point-of-sale order feed."""
