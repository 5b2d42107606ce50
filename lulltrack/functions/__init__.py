"""Column expressions for timestamps and text."""
