"""Column expressions for claim fields."""
