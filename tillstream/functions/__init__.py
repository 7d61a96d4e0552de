"""Column expressions for timestamps, monetary amounts and message payload decoding."""
