"""Row selection and cleaning.

Per-key choices are written as hash aggregates (``max`` of a struct whose
leading fields are the ordering) rather than ranked windows: the aggregate is
combined map-side, so a key holding a large share of the rows never lands whole
in one task, and the choice is deterministic because every column takes part
in the ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from creatorlens.functions.columns import is_finite


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values.

    Ties on ``order`` are broken by the remaining columns (greatest first,
    NULL lowest, texts last), so the result does not depend on row order or
    partitioning, and counts and times are the same whether or not texts are read.
    """
    keys, order = list(keys), list(order)
    rest = sorted((c for c in df.columns if c not in keys and c not in order),
                  key=lambda c: df.schema[c].dataType == StringType())
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order + rest]).select(*df.columns)


def rows_at_max(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Every row whose ``column`` equals its key's greatest non-NULL value (ties kept)."""
    keys = list(keys)
    top = df.groupBy(*keys).agg(F.max(column).alias("_top"))
    return (df.join(top, keys, "inner").filter(F.col(column) == F.col("_top"))
            .drop("_top").select(*df.columns))


def drop_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL, NaN or infinite."""
    cond: Column = F.lit(True)
    for c in columns:
        cond = cond & is_finite(F.col(c))
    return df.filter(cond)

