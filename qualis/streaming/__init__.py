"""Structured Streaming versions of the checks for feeds that keep landing."""
