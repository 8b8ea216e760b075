"""Structured Streaming versions of the daily profit, deposit and visit features."""
