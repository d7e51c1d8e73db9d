"""Configuration shared by all jobs."""

import tomllib
from dataclasses import dataclass, fields
from pathlib import Path


@dataclass(frozen=True)
class Settings:
    """Topic names, fetch policy and model limits. Secrets are passed separately and never stored here."""

    raw_topic: str = "news_raw"
    processed_topic: str = "news_processed"
    analyzed_topic: str = "news_analyzed"
    consumer_group: str = "group_1"

    run_minutes: int = 30
    item_limit: int = 30

    # Streaming trigger interval. 0: process the available input and stop.
    trigger_seconds: int = 0
    # Maximum input size per micro-batch, so that a backlog is committed incrementally. 0: no limit.
    max_batch_bytes: int = 0
    # Number of state store partitions, fixed by Spark on a stream's first run. 0: one per shuffle partition.
    state_partitions: int = 0

    feed_key_header: str = "x-api-key"
    fetch_attempts: int = 3
    fetch_timeout_s: float = 30.0
    fetch_pause_s: float = 2.0

    model_url: str = ""
    model_name: str = ""
    prompt_chars: int = 6000
    temperature: float = 0.1
    max_output_tokens: int = 1000
    seconds_per_call: float = 3.0
    model_lanes: int = 1
    model_attempts: int = 3

    def __post_init__(self) -> None:
        for name in (
            "run_minutes",
            "item_limit",
            "fetch_attempts",
            "prompt_chars",
            "model_lanes",
            "model_attempts",
        ):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")

    @property
    def run_seconds(self) -> int:
        return self.run_minutes * 60

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load overrides from a flat TOML file. Unknown keys raise an error, so typos are not silently ignored."""
        overrides = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = overrides.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise ValueError(
                f"unknown settings in {path}: {', '.join(sorted(unknown_keys))}"
            )
        return cls(**overrides)


DEFAULTS = Settings()
