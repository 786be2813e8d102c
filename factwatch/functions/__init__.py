"""Column expressions and value types: amounts, dates, platforms and the status rule."""
