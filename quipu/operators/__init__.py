"""Reusable DataFrame operators: keys, dimensions, lookups, checks, ranking."""
