"""Structured Streaming jobs that keep the sales fact and stock positions current."""
