"""DataFrame-to-DataFrame operators: log decoding, schema binding, rules, payloads."""
