"""Data quality checks on loaded data: key constraints, validation rules, duplicate lines and row counts."""
