"""Structured Streaming jobs over landed feed files."""

__all__ = []
