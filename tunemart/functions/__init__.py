"""Column expressions for text, numbers and epoch timestamps."""
