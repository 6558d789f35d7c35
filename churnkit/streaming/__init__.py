"""Structured Streaming jobs that keep the stored feature tables current."""
