"""Data sources: tables, feeds, topics, receivers and the synthetic event generator."""
