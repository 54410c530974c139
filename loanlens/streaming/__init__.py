"""Structured Streaming jobs that keep tables and reports current as rows arrive."""
