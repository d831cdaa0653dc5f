"""Structured Streaming jobs over a landing folder of headed CSV route files."""
