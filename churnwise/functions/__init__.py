"""Column expressions: lenient and strict parsing, derived customer fields."""
