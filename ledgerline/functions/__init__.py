"""Column expressions for typing text, months and exact money."""
