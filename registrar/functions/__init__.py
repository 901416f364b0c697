"""Column expressions used by the cleaning and validation jobs."""
