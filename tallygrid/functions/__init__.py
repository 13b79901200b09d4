"""Column expressions for keys, numbers, grades and CSV text."""
