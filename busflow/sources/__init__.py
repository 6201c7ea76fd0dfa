"""Readers of the raw tables and captured responses, and the upstream fetch."""
