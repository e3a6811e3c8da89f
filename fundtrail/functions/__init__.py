"""Column expressions for monetary amounts, names, raw lines and XML."""
