"""Reports on the amounts, columns, headers and sections of repaired tables."""
