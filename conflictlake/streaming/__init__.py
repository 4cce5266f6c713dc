"""Structured Streaming jobs over arriving release files and candidate rows."""
