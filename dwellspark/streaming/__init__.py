"""Structured Streaming versions of the day episode and dwell summary jobs."""

__all__ = []
