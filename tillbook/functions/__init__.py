"""Column expressions that clean and convert single values."""
