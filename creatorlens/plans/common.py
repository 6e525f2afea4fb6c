"""Steps shared by the public and the connected job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import size_tier
from creatorlens.operators import metrics as M
from creatorlens.operators.cleaning import drop_non_finite, latest_per_key
from creatorlens.operators.members import account_categories, member_lookup
from creatorlens.operators.scaling import scale_within_groups

MIN_MEAN_LIKES = 1.0
PEER_GROUP = ("main_category", "influencer_scale_type")


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One profile row per account: latest collection day, then the greatest follower and post counts."""
    return latest_per_key(profiles, ["acnt_id"], ["base_ymd", "follower_cnt", "media_cnt", "acnt_nm", "acnt_conn_yn"])


def latest_series(series: DataFrame) -> DataFrame:
    """One follower-series row per account: latest ``base_ymd``, then latest load time."""
    return latest_per_key(series, ["acnt_id"], ["base_ymd", "reg_date"])


def post_summary(rows: DataFrame, fill: Sequence[str], views: str | None = None) -> DataFrame:
    """Per-account summary of post rows (one pass; see :mod:`creatorlens.operators.metrics`)."""
    return M.account_post_summary(M.daily_post_summary(rows, fill, views=views), fill, views is not None)


def eligible_accounts(summary: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summaries of accounts whose mean visible like count exceeds 1, with the account attributes."""
    mean_like = F.col("sum_like_cnt").cast("double") / F.col("n_like_cnt").cast("double")
    return summary.filter(mean_like > MIN_MEAN_LIKES).join(accounts, "acnt_id", "inner")


def fill_post_rows(rows: DataFrame, eligible: DataFrame, fill: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Post rows of eligible accounts; a NULL count becomes the ceiling of the account's mean.

    A count stays NULL when the account has no visible value of it. ``carry``
    names account attributes to attach. The account side is one row per
    account; AQE broadcasts it when its measured size allows.
    """
    means = eligible.select("acnt_id", *carry, *[
        (F.col(f"sum_{c}").cast("double") / F.col(f"n_{c}").cast("double")).alias(f"_mean_{c}") for c in fill])
    filled = {c: F.coalesce(F.col(c), F.ceil(F.col(f"_mean_{c}"))).cast("bigint") for c in fill}
    return rows.join(means, "acnt_id", "inner").withColumns(filled).drop(*[f"_mean_{c}" for c in fill])


def eligible_and_filled(rows: DataFrame, accounts: DataFrame, fill: Sequence[str]) -> DataFrame:
    """Eligibility and filling on rows without post times (counts only)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in fill:
        aggs += [F.sum(c).alias(f"sum_{c}"), F.count(c).alias(f"n_{c}")]
    summary = rows.groupBy("acnt_id").agg(*aggs)
    carry = [c for c in accounts.columns if c != "acnt_id"]
    return fill_post_rows(rows, eligible_accounts(summary, accounts), fill, carry)


def with_tier(df: DataFrame, followers: str = "follower_cnt") -> DataFrame:
    return df.withColumn("influencer_scale_type", size_tier(followers))


def attach_categories(scores: DataFrame, labels: DataFrame, exclude_ids: DataFrame | None = None) -> DataFrame:
    """Join one category label per account; accounts in ``exclude_ids`` lose theirs; NULL category drops."""
    cats = account_categories(labels).select("acnt_id", "main_category", "top_3_category")
    if exclude_ids is not None:
        cats = cats.join(exclude_ids, "acnt_id", "left_anti")
    return scores.join(cats, "acnt_id", "inner").filter(F.col("main_category").isNotNull())


def attach_members(scores: DataFrame, members: DataFrame) -> DataFrame:
    """Member id, login and connection flag for publishing, matched on the handle."""
    return scores.join(member_lookup(scores.select("acnt_nm"), members), "acnt_nm", "left")


def scale_peers(enriched: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Scale each metric 1..5 within (main_category, influencer_scale_type); constant groups get 3.0."""
    return scale_within_groups(drop_non_finite(enriched, metrics), metrics, PEER_GROUP, 1.0, 5.0, 3.0)
