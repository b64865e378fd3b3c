"""Registry of tables monitored by health checks."""

from dataclasses import dataclass

from yardlight.config.files import settings_from


@dataclass(frozen=True)
class MonitoredTable:
    """A monitored table and its freshness requirement."""

    name: str
    freshness: str | None = None
    max_age_days: int = 1


def load_registry(path: str | None = None) -> list[MonitoredTable]:
    """Load the table registry from ``path``, defaulting to the packaged file."""
    with settings_from(path, "tables.toml") as settings:
        if not settings["tables"]:
            raise ValueError("the registry lists no table")
        return [
            MonitoredTable(name, **entry) for name, entry in settings["tables"].items()
        ]
