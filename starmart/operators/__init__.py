"""Reusable DataFrame operators: projection, set operations, grouping, keys and lookups."""
