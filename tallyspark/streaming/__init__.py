"""Structured Streaming jobs that keep masters, positions and bars current."""
