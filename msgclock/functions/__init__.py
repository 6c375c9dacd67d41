"""Column expressions: payload decoding and encoding, log and report lines, time arithmetic."""
