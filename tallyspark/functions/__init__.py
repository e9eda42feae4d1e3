"""Column expressions for parsing export text: fields, amounts and dates."""
