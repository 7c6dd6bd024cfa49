"""Structured Streaming jobs over a stream of receipt files."""

__all__ = [
]
