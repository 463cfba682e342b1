"""Structured Streaming jobs over bronze deliveries as they arrive."""
