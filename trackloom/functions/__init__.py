"""Column expressions for comparing names and parsing dates and scores."""
