"""Column expressions for packed strings, type casting, date arithmetic and clinical definitions."""
