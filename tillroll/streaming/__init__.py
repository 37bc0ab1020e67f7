"""Structured Streaming versions of the silver table and two gold aggregates."""
