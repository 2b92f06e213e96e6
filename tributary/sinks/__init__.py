"""Sinks: delivering payloads out of the cluster."""
