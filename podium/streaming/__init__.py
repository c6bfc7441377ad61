"""Structured Streaming jobs over arriving entry rows and landed objects."""
