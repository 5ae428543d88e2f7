"""Column expressions for rules that no single built-in function gives."""
