"""Column functions: byte access, value conversions and JSON envelopes."""
