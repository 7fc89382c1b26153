"""Structured Streaming jobs that incrementally update scores, encodings and monitors."""
