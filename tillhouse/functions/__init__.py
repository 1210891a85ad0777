"""Column expressions for feed values: timestamps, monetary amounts, strings and CSV fields."""
