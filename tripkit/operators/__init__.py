"""Reusable DataFrame operators: lookups, deduplication, ranking, checks, table writes."""
