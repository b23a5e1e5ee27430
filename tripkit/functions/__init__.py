"""Column expressions: text renderings, fingerprints and time arithmetic."""
