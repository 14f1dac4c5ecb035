"""Column expressions used across the jobs; all built-in Spark functions."""
