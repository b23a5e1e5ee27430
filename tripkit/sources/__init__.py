"""Readers: monthly trip tables, CSV text, paged API responses, ride topics."""
