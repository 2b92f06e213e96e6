"""Structured Streaming jobs over relayed log events and ordinary tables."""
