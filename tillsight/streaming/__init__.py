"""Structured Streaming jobs that keep reports current as view rows arrive."""
