"""Column expressions for quote fields, JSON documents, currency pairs, timestamps and rate arithmetic."""
