"""Structured Streaming jobs that keep campaign reports current as rows arrive."""
