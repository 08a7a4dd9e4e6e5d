"""Column expressions for parsing and rendering records, and the user-function hooks."""
