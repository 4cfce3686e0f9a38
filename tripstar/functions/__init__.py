"""Column expressions for geographic points, timestamps, calendar labels and CSV text."""
