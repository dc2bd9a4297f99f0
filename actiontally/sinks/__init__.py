"""Data sinks: tables with idempotent writes, and the entity store."""
