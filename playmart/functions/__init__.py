"""Column expressions for dates, JSON type coercion, text normalization and row hashing."""
