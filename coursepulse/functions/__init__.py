"""Column expressions: strict and lenient parsing, code labels."""
