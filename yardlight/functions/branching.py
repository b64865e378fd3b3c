"""Helpers for composing column expressions."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, isnull, lit, when, xxhash64


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition, otherwise ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_lookup(column: str, mapping: Mapping[str, Any], default: Any = None) -> Column:
    """Look up a column's values in a small configuration mapping, avoiding a join."""
    key_col = col(column)
    return first_match(
        ((key_col == key, value) for key, value in mapping.items()), default
    )


def evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row, regardless of how often it is referenced downstream.

    Predicate pushdown inlines a projected expression into every filter pushed past the projection. Spark cannot
    inline a generator, so expensive parsing is wrapped in a single-element ``explode``.
    """
    return explode(array(expr))


def nulls_last_sort_key(column: str) -> tuple[Column, Column]:
    """Return two struct fields that make ``min(struct(...))`` order a column with nulls last."""
    return isnull(column).alias(f"no_{column}"), col(column)


def prepend_key_hash(*keys: str) -> list[Column | str]:
    """Prepend a hash of the keys to speed up sort-based windows and aggregations.

    The groups are unchanged. Spark's sort prefix comparison only helps when the first eight bytes of the leading
    key differ, which is not the case for IDs with a common prefix.
    """
    return [xxhash64(*keys), *keys]
