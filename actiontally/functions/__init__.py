"""Column expressions for time arithmetic, JSON messages and entity keys."""
