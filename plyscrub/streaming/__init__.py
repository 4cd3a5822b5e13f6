"""Structured Streaming jobs over arriving dataset files and live broadcast feeds."""
