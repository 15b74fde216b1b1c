"""Column expressions for dates, coordinates, names and CSV records."""
