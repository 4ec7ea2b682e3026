"""Structured Streaming versions of the sale intake and the recent price summary."""
