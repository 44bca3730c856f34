"""Structured Streaming versions of the counts and of the correction-feed merge."""
