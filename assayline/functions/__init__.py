"""Column expressions for money, time and JSON messages."""
