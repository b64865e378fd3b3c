"""Configuration for a proposed change to a job's query."""

from collections.abc import Sequence
from dataclasses import dataclass

from yardlight.config.files import settings_from


@dataclass(frozen=True)
class QueryChange:
    """A job's current and proposed SQL, and the key columns expected to uniquely identify a row."""

    job_name: str
    key_columns: Sequence[str]
    current_sql: str
    proposed_sql: str
    change_id: int = 0


def load_change(path: str | None = None) -> QueryChange:
    """Load the query change from ``path``, defaulting to the packaged file."""
    with settings_from(path, "snapshot_change.toml") as settings:
        return QueryChange(**settings)
