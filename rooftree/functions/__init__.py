"""Column expressions for listing fields, place names, timestamps and HTML elements."""
