"""Lagged values for comparing a daily metric with earlier days."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, isnotnull, lit, struct, when


def with_lagged_values(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    value_col: str,
    lag_days: Mapping[str, int],
) -> DataFrame:
    """Add a column per ``lag_days`` entry with the key's ``value_col`` from exactly that many calendar days earlier.

    ``df`` has one row per key and day. A missing day yields null, whereas ``lag`` would use another day's row.
    Each row is exploded to the later days that reference it, so ``df`` is evaluated only once.
    """
    other_cols = [name for name in df.columns if name not in (*keys, day)]
    exploded = df.withColumn("_age", explode(lit([0, *lag_days.values()])))
    offset = col("_age")
    aggregated = exploded.groupBy(*keys, date_add(day, offset).alias(day)).agg(
        F.max(when(offset == 0, struct(*other_cols))).alias("_own"),
        *(
            F.max(when(offset == days, col(value_col))).alias(name)
            for name, days in lag_days.items()
        ),
    )
    return aggregated.filter(isnotnull("_own")).select(*keys, day, "_own.*", *lag_days)
