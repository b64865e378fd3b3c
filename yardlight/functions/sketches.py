"""Theta sketches of distinct values. Estimates are independent of input order and duplicates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    try_divide,
    xxhash64,
)

# A sketch retains up to 2**14 hashes. It is exact below that cardinality and has a standard error of 0.8% above it.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a non-null column into a sketch. Values are hashed first because sketches ignore empty strings."""
    return theta_sketch_agg(xxhash64(column), SKETCH_BITS)


def union_sketches(column: str) -> Column:
    """Aggregate a column of sketches into their union."""
    return theta_union_agg(column, SKETCH_BITS)


def sketch_jaccard_similarity(left: str, right: str) -> Column:
    """Estimate the Jaccard similarity of two sketches, from 0 to 1. Return 0 if either is null."""
    intersection_size = theta_sketch_estimate(theta_intersection(left, right))
    union_size = theta_sketch_estimate(theta_union(left, right, SKETCH_BITS))
    return least(
        coalesce(try_divide(intersection_size, union_size), lit(0.0)), lit(1.0)
    )
