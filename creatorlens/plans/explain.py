"""Why public scores moved between two runs: through a creator's own results or through the peers'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.plans.common import PEER_GROUP, scale_peers
from creatorlens.plans.public import PublicRun
from creatorlens.schemas import PUBLIC_METRICS
from creatorlens.session import cut_lineage


def _scored(run: PublicRun, suffix: str) -> DataFrame:
    """Every scored account with its unscaled metrics (raw_) and its scores (score_), named after the run."""
    raw = cut_lineage(run.enriched.select("acnt_id", *PEER_GROUP, *PUBLIC_METRICS), "raw_scores")
    both = scale_peers(raw.withColumns({f"raw_{m}": F.col(m) for m in PUBLIC_METRICS}), PUBLIC_METRICS)
    return both.select("acnt_id", *[F.col(g).alias(f"{g}_{suffix}") for g in PEER_GROUP],
                       *[F.col(f"raw_{m}").alias(f"raw_{m}_{suffix}") for m in PUBLIC_METRICS],
                       *[F.col(m).alias(f"score_{m}_{suffix}") for m in PUBLIC_METRICS])


def explain_score_changes(earlier: PublicRun, later: PublicRun) -> DataFrame:
    """Per account scored in both runs and metric, the change of its score in two parts.

    own_change is how far the score would have moved had the earlier peers stood still: the new value on their scale, which
    may lie beyond 1 to 5. peer_change is the rest, a move to another group included.
    """
    before, after = cut_lineage(_scored(earlier, "prev"), "scored"), _scored(later, "cur")
    group = [f"{g}_prev" for g in PEER_GROUP]
    bounds = before.groupBy(*group).agg(*[f(f"raw_{m}_prev").alias(f"{n}_{m}") for m in PUBLIC_METRICS
                                          for n, f in (("min", F.min), ("max", F.max))])
    rows = before.join(after, "acnt_id").join(F.broadcast(bounds), group)  # one row per peer group
    parts = []
    for m in PUBLIC_METRICS:
        low, high, value = F.col(f"min_{m}"), F.col(f"max_{m}"), F.col(f"raw_{m}_cur")
        still = F.when(low == high, 3.0).otherwise(1 + 4 * F.try_divide(value - low, high - low))
        old, new = F.col(f"score_{m}_prev"), F.col(f"score_{m}_cur")
        parts.append(F.struct(F.lit(m).alias("metric"), F.col(f"raw_{m}_prev").alias("raw_prev"), value.alias("raw_cur"),
                              old.alias("score_prev"), new.alias("score_cur"), F.round(still - old, 6).alias("own_change"),
                              F.round(new - still, 6).alias("peer_change")))
    return rows.select("acnt_id", F.explode(F.array(*parts)).alias("part")).select("acnt_id", "part.*")
