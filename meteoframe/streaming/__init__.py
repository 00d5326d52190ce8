"""Structured Streaming jobs that keep reports and curated tables current as readings arrive."""
