"""Structured Streaming jobs. Each job stores its checkpoint and output in a single directory."""
