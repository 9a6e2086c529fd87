"""Column expressions for cells, money, text and dates."""
