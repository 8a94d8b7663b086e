"""Column expressions: payload decoding, event-time parsing, status and keys."""
