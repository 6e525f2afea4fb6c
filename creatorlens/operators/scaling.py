"""Min-max scaling of metrics, within peer groups or over all rows.

Peer groups are few (categories x five size tiers) but can be very unequal,
so scaling never uses a window over the group: the group minima and maxima are
a small aggregate joined back on the group key. AQE sees the measured size of
that aggregate and broadcasts it, which keeps a dominant group from landing in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.operators.cleaning import drop_non_finite
from creatorlens.session import cut_lineage


def scale_within_groups(df: DataFrame, metrics: Sequence[str], by: Sequence[str], lo: float = 1.0,
                        hi: float = 5.0, constant: float = 3.0, reverse: Sequence[str] = (),
                        log: bool = False) -> DataFrame:
    """Replace each metric x by ``lo + (hi - lo)(x - min)/(max - min)`` inside its group.

    A group where max equals min (a single row included) gets ``constant``.
    Rows with a NULL group key or a non-finite metric are dropped before the
    bounds are taken. ``log`` first maps x to ln(1 + x), dropping rows with a
    metric at or below -1. Metrics in ``reverse`` become ``hi - scaled``; the
    constant is not flipped.
    """
    metrics, by = list(metrics), list(by)
    for m in reverse:
        if m not in metrics:
            raise ValueError(f"reverse column {m!r} is not a scaled metric")
    rows = df
    for key in by:
        rows = rows.filter(F.col(key).isNotNull())
    rows = drop_non_finite(rows, metrics)
    if log:
        cond = F.lit(True)
        for m in metrics:
            cond = cond & (F.col(m) > F.lit(-1.0))
        rows = rows.filter(cond).withColumns({m: F.log1p(F.col(m)) for m in metrics})
    bounds = rows.groupBy(*by).agg(*[F.min(m).alias(f"_min_{m}") for m in metrics],
                                   *[F.max(m).alias(f"_max_{m}") for m in metrics])
    joined = rows.join(bounds, by, "inner")
    scaled = {}
    for m in metrics:
        mn, mx = F.col(f"_min_{m}"), F.col(f"_max_{m}")
        s = F.lit(lo) + F.lit(hi - lo) * (F.col(m) - mn) / (mx - mn)
        if m in reverse:
            s = F.lit(hi) - s
        scaled[m] = F.when(mx == mn, F.lit(constant)).otherwise(s)
    return joined.withColumns(scaled).select(*df.columns)


def scale_over_all(df: DataFrame, metrics: Sequence[str], lo: float = 0.0, hi: float = 5.0,
                   constant: float | None = None, reverse: Sequence[str] = ()) -> DataFrame:
    """Min-max scale each metric over all rows; a constant column gets ``constant`` (default ``lo``).

    The rows are materialised first, so the bounds (one aggregate row,
    fetched and inlined as literals) and the scaled rows read the same
    materialised input instead of evaluating its plan twice; no join is needed.
    """
    metrics = list(metrics)
    df = cut_lineage(df)
    const = lo if constant is None else constant
    row = df.agg(*[F.min(m).alias(f"mn_{m}") for m in metrics], *[F.max(m).alias(f"mx_{m}") for m in metrics]).first()
    out = {}
    for m in metrics:
        mn, mx = row[f"mn_{m}"], row[f"mx_{m}"]
        if mn is None or mx is None or mn == mx:
            s = F.when(F.col(m).isNotNull(), F.lit(float(const)))
        else:
            s = F.lit(lo) + F.lit(hi - lo) * (F.col(m) - F.lit(float(mn))) / F.lit(float(mx) - float(mn))
            if m in reverse:
                s = F.lit(hi) - s
        out[m] = s
    return df.withColumns(out)
