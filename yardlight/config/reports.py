"""Configuration for the contents of a periodic report."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from yardlight.config.files import settings_from
from yardlight.functions.text import extract_template_fields


@dataclass(frozen=True)
class MetricTotal:
    """The sum of a metric over one node's rows."""

    grain: str
    node: str
    metric: str


@dataclass(frozen=True)
class RollupSection:
    """A single-row section showing a total, optionally as a share of another total."""

    name: str
    total: MetricTotal
    denominator: MetricTotal | None


@dataclass(frozen=True)
class RankedSection:
    """A section showing the top N nodes at a grain, optionally as shares of a total."""

    name: str
    grain: str
    metric: str
    top_n: int
    label_format: str
    denominator: MetricTotal | None


@dataclass(frozen=True)
class Report:
    """A report's input columns, periods and sections."""

    dimensions: tuple[str, ...]
    metrics: tuple[str, ...]
    rank_column: str | None
    flag_column: str | None
    period_column: str
    header_format: str
    period_count: int
    sections: tuple[RollupSection | RankedSection, ...]

    def __post_init__(self) -> None:
        if missing_dimensions := {"grain", "node", self.period_column} - set(
            self.dimensions
        ):
            raise ValueError(f"dimensions lack {', '.join(sorted(missing_dimensions))}")
        used_metrics = {total.metric for total in self.totals} | {
            section.metric for section in self.ranked
        }
        if undeclared_metrics := used_metrics - set(self.metrics):
            raise ValueError(
                f"sections use the undeclared metrics {', '.join(sorted(undeclared_metrics))}"
            )
        if not self.sections or self.period_count < 1:
            raise ValueError("a report needs at least one section and one period")

    @property
    def period(self) -> list[str]:
        """The period key columns. Includes ``year``, if available, to distinguish the same week in different years."""
        return list(
            dict.fromkeys(
                name for name in ("year", self.period_column) if name in self.dimensions
            )
        )

    @property
    def ranked(self) -> list[RankedSection]:
        """The ranked sections."""
        return [
            section for section in self.sections if isinstance(section, RankedSection)
        ]

    @property
    def totals(self) -> list[MetricTotal]:
        """The distinct totals that sections display or use as denominators."""
        rollup_totals = [
            section.total
            for section in self.sections
            if isinstance(section, RollupSection)
        ]
        denominators = [
            section.denominator for section in self.sections if section.denominator
        ]
        return list(dict.fromkeys(rollup_totals + denominators))

    @property
    def label_columns(self) -> list[str]:
        """The columns referenced by label templates."""
        return list(
            dict.fromkeys(
                name
                for section in self.ranked
                for name in extract_template_fields(section.label_format)
            )
        )

    @property
    def required_columns(self) -> list[str]:
        """The columns required in an input export."""
        ranking_columns = [
            name for name in (self.rank_column, self.flag_column) if name
        ]
        return list(
            dict.fromkeys(
                [*self.dimensions, *self.metrics, *ranking_columns, *self.label_columns]
            )
        )


def parse_sections(
    config: Mapping[str, Any],
) -> Iterator[RollupSection | RankedSection]:
    """Yield one section per metric in a section's configuration."""
    denominator = (
        MetricTotal(**config["denominator"]) if "denominator" in config else None
    )
    for metric in config["metrics"]:
        name = (
            config["name"]
            if len(config["metrics"]) == 1
            else f"{config['name']}: {metric}"
        )
        if config["type"] == "rollup":
            yield RollupSection(
                name, MetricTotal(config["grain"], config["node"], metric), denominator
            )
        elif config["type"] == "ranked":
            yield RankedSection(
                name,
                config["grain"],
                metric,
                config["top_n"],
                config.get("label_format", "{node}"),
                denominator,
            )
        else:
            raise ValueError(f"section {name!r} is neither a rollup nor ranked")


def load_report(path: str | None = None) -> Report:
    """Load the report configuration from ``path``, defaulting to the packaged file."""
    with settings_from(path, "weekly_report.toml") as settings:
        data = settings["data"]
        periods = settings["periods"]
        ranking_columns = data.get("ranking_columns", {})
        return Report(
            dimensions=tuple(data["dimensions"]),
            metrics=tuple(data["metrics"]),
            rank_column=ranking_columns.get("rank_col"),
            flag_column=ranking_columns.get("flag_col"),
            period_column=periods["column"],
            header_format=periods["header_format"],
            period_count=periods["count"],
            sections=tuple(
                section
                for section_config in settings["sections"]
                for section in parse_sections(section_config)
            ),
        )
