"""Readers of the input tables and raw feeds, and writers of stored tables."""
