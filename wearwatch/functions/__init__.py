"""Column expressions: small rules that turn columns into columns."""
