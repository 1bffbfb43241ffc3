"""Column expressions for JSON and CSV text, numbers, timestamps and price arithmetic."""
