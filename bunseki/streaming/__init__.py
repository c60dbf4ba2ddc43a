"""Structured Streaming jobs over an arriving purchase log."""
