"""Column expressions for text, dates, numbers and loosely typed JSON."""
