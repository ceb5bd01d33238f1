"""Structured Streaming jobs: the inbox stream and continuous monitors."""
