"""Reusable DataFrame operators: keyed deduplication, size-checked joins,
JSON normalisation and data-quality checks."""
