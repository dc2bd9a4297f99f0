"""Configuration for a counter deployment."""

from __future__ import annotations

from dataclasses import dataclass

from actiontally.functions.keys import DEFAULT_KIND, DEFAULT_NAMESPACE, EntityScope

# Deployment defaults.
DEFAULT_RECEIVERS = 4
DEFAULT_PARTITIONS = 20
DEFAULT_WINDOW_SECS = 10
DEFAULT_BATCH_MESSAGES = 50_000_000
DEFAULT_BATCH_BYTES = 4 * 2**30

# Maximum messages per queue pull and maximum entities per store write request.
MAX_PULL_SIZE = 500
MAX_WRITE_SIZE = 500

# Appended to the topic name to form the counter's subscription name.
SUBSCRIPTION_SUFFIX = "_useractioncounter"

# Numeric settings, each of which must be at least 1.
SIZING_FIELDS = (
    "num_receivers",
    "num_partitions",
    "window_secs",
    "max_batch_messages",
    "max_batch_bytes",
)


class InvalidSettingsError(ValueError):
    """Raised when a required setting is missing or a numeric setting is out of range."""


@dataclass(frozen=True)
class CounterSettings:
    """Source, entity key and sizing settings for the counter.

    Attributes:
        project: Project that owns the topic; first component of the entity key.
        topic: Input topic whose messages are counted.
        namespace: Second component of the entity key.
        kind: Third component of the entity key.
        checkpoint_path: Directory for running totals and source offsets. Defaults to a path in
            the shared directory derived from the other settings, so a restarted job resumes.
        num_receivers: Number of parallel receivers sharing the subscription.
        num_partitions: Number of state partitions; fixed for the lifetime of a checkpoint.
        window_secs: Micro-batch trigger interval in seconds.
        max_batch_messages: Maximum number of Kafka messages per micro-batch.
        max_batch_bytes: Maximum bytes per micro-batch from a file source, in whole files.
    """

    project: str
    topic: str
    namespace: str = DEFAULT_NAMESPACE
    kind: str = DEFAULT_KIND
    checkpoint_path: str | None = None
    num_receivers: int = DEFAULT_RECEIVERS
    num_partitions: int = DEFAULT_PARTITIONS
    window_secs: int = DEFAULT_WINDOW_SECS
    max_batch_messages: int = DEFAULT_BATCH_MESSAGES
    max_batch_bytes: int = DEFAULT_BATCH_BYTES

    def __post_init__(self) -> None:
        errors = [
            f"{name} is required"
            for name in ("project", "topic")
            if getattr(self, name) is None
        ]
        errors += [
            f"{name} must be at least 1"
            for name in SIZING_FIELDS
            if getattr(self, name) < 1
        ]
        if errors:
            raise InvalidSettingsError("; ".join(errors))

    @property
    def subscription(self) -> str:
        return self.topic + SUBSCRIPTION_SUFFIX

    @property
    def scope(self) -> EntityScope:
        return EntityScope(self.project, self.namespace, self.kind)
