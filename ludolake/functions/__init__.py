"""Column expressions: parsers for raw text and measures shared across reports."""
