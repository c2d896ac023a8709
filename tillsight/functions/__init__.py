"""Column expressions: calendar fields and statistics."""
