"""Structured Streaming jobs over arriving workbook rows."""
