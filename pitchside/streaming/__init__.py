"""Structured Streaming jobs over the player change feed."""
