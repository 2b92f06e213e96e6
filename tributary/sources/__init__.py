"""Readers for landed log files, relayed events, log listings and plain tables."""
