"""Column expressions for epoch hours, statistics, text and JSON."""
