"""Worksheet layout for a report. These settings are stored in the report's configuration file."""

from collections.abc import Mapping
from dataclasses import dataclass

from yardlight.config.files import settings_from
from yardlight.config.reports import RankedSection, parse_sections
from yardlight.functions.text import column_number


@dataclass(frozen=True)
class SectionPlacement:
    """A section's row range, label column and optional lookup key column."""

    rows: range
    label_col: int
    key_col: int | None


@dataclass(frozen=True)
class ReportLayout:
    """A report's period key and header rows, period columns, and section placements keyed by section name."""

    key_row: int
    header_row: int
    period_cols: range
    places: Mapping[str, SectionPlacement]

    def __post_init__(self) -> None:
        occupied_rows = {self.key_row, self.header_row}
        for name, placement in self.places.items():
            columns = [*self.period_cols, placement.label_col, placement.key_col]
            if occupied_rows.intersection(placement.rows) or len(set(columns)) < len(
                columns
            ):
                raise ValueError(f"section {name!r} would overwrite other cells")
            occupied_rows.update(placement.rows)


def load_layout(path: str | None = None) -> ReportLayout:
    """Load the report layout from ``path``, defaulting to the packaged file.

    A section without a target row is placed after the previous section.
    """
    with settings_from(path, "weekly_report.toml") as settings:
        periods, placements = settings["periods"], {}
        key_row = periods.get("hidden_key_row", 1)
        header_row = periods.get("display_header_row", key_row + 1)
        row = header_row + 1
        for section_config in settings["sections"]:
            row = (
                section_config.get("target_row")
                or section_config.get("target_start_row")
                or row + 1
            )
            key_col = (
                column_number(section_config["key_col"])
                if "key_col" in section_config
                else None
            )
            for section in parse_sections(section_config):
                rows = range(
                    row,
                    row + (section.top_n if isinstance(section, RankedSection) else 1),
                )
                placements[section.name] = SectionPlacement(
                    rows, column_number(section_config.get("label_col", "B")), key_col
                )
                row = rows.stop
        first_col = column_number(periods.get("header_start_col", "C"))
        return ReportLayout(
            key_row,
            header_row,
            range(first_col, first_col + periods["count"]),
            placements,
        )
