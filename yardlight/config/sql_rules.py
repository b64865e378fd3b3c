"""Registry of SQL lint rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from yardlight.config.files import settings_from


@dataclass(frozen=True)
class SqlRule:
    """A SQL lint rule and its suggested ``correction``. The other fields are documented in the packaged registry."""

    name: str
    correction: str
    signs: Sequence[str]
    remedy: str | None = None
    within: str | None = None
    reads_snapshot: bool = False

    def __post_init__(self) -> None:
        if not self.signs:
            raise ValueError(f"the rule {self.name} has no signs")


def load_sql_rules(path: str | None = None) -> list[SqlRule]:
    """Load the SQL lint rules from ``path``, defaulting to the packaged file."""
    with settings_from(path, "sql_rules.toml") as settings:
        if not settings:
            raise ValueError("the registry lists no rule")
        return [SqlRule(name, **rule) for name, rule in settings.items()]
