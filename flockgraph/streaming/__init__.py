"""Structured Streaming versions of the follower counters."""
