"""How unusual a follower change is among accounts of similar size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import size_tier
from creatorlens.operators.ranking import group_median
from creatorlens.session import cut_lineage

TIER = "influencer_scale_type"


def follower_changes(series: DataFrame) -> DataFrame:
    """The daily change in percent between neighbouring days of each account with followers.

    ``series`` has one row per account and day (acnt_id, base_ymd, follower_cnt); unknown and zero counts are skipped.
    """
    by_day = Window.partitionBy("acnt_id").orderBy("base_ymd")  # one row a day, so accounts stay small
    rows = series.filter("follower_cnt > 0").select(
        "acnt_id", "base_ymd", F.lag("follower_cnt").over(by_day).alias("fol_prev"), "follower_cnt",
        F.date_diff("base_ymd", F.lag("base_ymd").over(by_day)).alias("days")).filter("fol_prev IS NOT NULL")
    change = (F.col("follower_cnt") - F.col("fol_prev")) / F.col("fol_prev") * 100 / F.col("days")
    return rows.withColumn(TIER, size_tier("fol_prev")).withColumn("daily_change", change)


def follower_jumps(series: DataFrame) -> DataFrame:
    """Every change with its distance from the median of its size tier, in median absolute deviations.

    Both medians are exact, however many changes a tier has. The deviation is null where half of the changes are equal.
    """
    changes = cut_lineage(follower_changes(series), "follower_changes")
    centred = cut_lineage(changes.join(F.broadcast(group_median(changes, [TIER], "daily_change", "typical")), TIER)
                          .withColumn("off", F.col("daily_change") - F.col("typical"))
                          .withColumn("distance", F.abs("off")), "follower_changes")
    spread = group_median(centred, [TIER], "distance", "spread")  # one row per tier
    return centred.join(F.broadcast(spread), TIER).select(
        "acnt_id", "base_ymd", "fol_prev", "follower_cnt", "days", TIER, "daily_change",
        F.when(F.col("spread") != 0, F.round(F.col("off") / F.col("spread"), 6)).alias("deviation"))
