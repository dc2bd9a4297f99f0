"""Count user actions from a message queue and keep the totals in an entity store."""

__version__ = "0.1.0"
