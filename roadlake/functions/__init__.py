"""Column expressions for message payloads."""
