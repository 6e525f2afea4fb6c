"""Connected job: creators who linked their account and deliver daily insights.

Compares two daily loads (seven and six days before the run date): post
insights of the later day give the post rows and the cohort; the earlier
follower series gives followers and the size tier; the later profile insights
give the handle. Six metrics are computed (posting activity, follower growth,
net follower flow, post efficiency, post popularity, advertising efficiency)
and scaled 1..5 among peers of the same category and size tier.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.operators import metrics as M
from creatorlens.operators.cleaning import drop_non_finite, latest_per_key
from creatorlens.operators.members import interest_by_account, latest_seller_stats
from creatorlens.plans.common import (attach_categories, attach_members, eligible_accounts, fill_post_rows,
                                      latest_series, post_summary, scale_peers, with_tier)
from creatorlens.schemas import CONNECTED_FEEDS, CONNECTED_METRICS, CONNECTED_SCORE_COLUMNS
from creatorlens.sources.snapshots import loaded_on, require_days, snapshot_days
from creatorlens.sources.tables import CreatorTables

CONNECTED_FILL = ("like_cnt", "cmnt_cnt", "share_cnt", "save_cnt", "views_cnt", "reach_cnt")
PREPARED_COLUMNS = ("acnt_id", "acnt_nm", "media_id", "media_cn", "reg_dt") + CONNECTED_FILL + (
    "follower_cnt", "influencer_scale_type")
SCORECARD_COLUMNS = ("acnt_id", "acnt_nm", "influencer_scale_type") + CONNECTED_METRICS
REQUIRED_METRICS = CONNECTED_METRICS[:5]


@dataclass
class ConnectedRun:
    """The connected job's plan for one pair of load days; every frame is lazy."""

    tables: CreatorTables
    prev_day: dt.date
    cur_day: dt.date

    @classmethod
    def for_date(cls, tables: CreatorTables, as_of: dt.date, offsets: tuple[int, int] = (7, 6),
                 check: bool = True) -> "ConnectedRun":
        """Loads ``offsets`` days before ``as_of``; with ``check`` fail early when a feed lacks a day."""
        prev_day, cur_day = snapshot_days(as_of, offsets)
        if check:
            require_days({name: tables.table(name) for name in CONNECTED_FEEDS}, [prev_day, cur_day])
        return cls(tables, prev_day, cur_day)

    # -- inputs -------------------------------------------------------------
    @cached_property
    def prev_series(self) -> DataFrame:
        return latest_series(loaded_on(self.tables.profile_series, self.prev_day))

    @cached_property
    def cur_series(self) -> DataFrame:
        return latest_series(loaded_on(self.tables.profile_series, self.cur_day))

    @cached_property
    def cur_profile_insights(self) -> DataFrame:
        return latest_per_key(loaded_on(self.tables.profile_insights, self.cur_day), ["acnt_id"],
                              ["base_ymd", "reg_date"])

    @cached_property
    def cur_posts(self) -> DataFrame:
        """Later-day post insights, one row per post (latest load of the day)."""
        return latest_per_key(loaded_on(self.tables.post_insights, self.cur_day), ["media_id"], ["reg_date"])

    @cached_property
    def metric_posts(self) -> DataFrame:
        """The same rows for the metrics, which read no captions."""
        posts = loaded_on(self.tables.post_insights, self.cur_day).drop("media_cn", "acnt_nm")
        return latest_per_key(posts, ["media_id"], ["reg_date"])

    @cached_property
    def cohort(self) -> DataFrame:
        """Accounts with an earlier series row (non-zero posts) and a later handle.

        Having later-day posts is implied wherever the cohort meets the post
        summary, so the cohort itself does not read the posts.
        """
        return with_tier(
            self.prev_series.select("acnt_id", "follower_cnt", "media_cnt").filter(F.col("media_cnt") != 0)
            .join(self.cur_profile_insights.select("acnt_id", "acnt_nm"), "acnt_id", "inner"))

    @cached_property
    def raw_post_rows(self) -> DataFrame:
        return self.cur_posts.drop("acnt_nm")

    @cached_property
    def eligible(self) -> DataFrame:
        """Per-account post summary of eligible accounts with followers, handle and tier."""
        return eligible_accounts(post_summary(self.metric_posts, CONNECTED_FILL, "views_cnt"), self.cohort)

    @cached_property
    def accounts(self) -> DataFrame:
        return self.eligible.select("acnt_id", "acnt_nm", "follower_cnt", "media_cnt", "influencer_scale_type")

    @cached_property
    def prepared(self) -> DataFrame:
        """Eligible post rows with hidden counts filled, followers, handle and tier."""
        return fill_post_rows(self.raw_post_rows, self.eligible, CONNECTED_FILL,
                              ("acnt_nm", "follower_cnt", "influencer_scale_type")).select(*PREPARED_COLUMNS)

    # -- metrics ------------------------------------------------------------
    @cached_property
    def follower_pair_all(self) -> DataFrame:
        return M.follower_pair(self.prev_series, self.cur_series)

    @cached_property
    def follower_pair(self) -> DataFrame:
        return self.follower_pair_all.join(self.accounts.select("acnt_id"), "acnt_id", "left_semi")

    @cached_property
    def activity(self) -> DataFrame:
        return M.activity_from_summary(self.eligible)

    @cached_property
    def growth(self) -> DataFrame:
        return M.follower_growth(self.follower_pair)

    @cached_property
    def net_flow_all(self) -> DataFrame:
        """Net follower flow of every account with flows and followers on the later day."""
        flows = loaded_on(self.tables.follow_flows, self.cur_day)
        return M.follower_net_flow(M.pivot_follow_flows(flows), self.cur_series.select("acnt_id", "follower_cnt"))

    @cached_property
    def net_flow(self) -> DataFrame:
        return self.net_flow_all.join(self.accounts.select("acnt_id"), "acnt_id", "left_semi")

    @cached_property
    def efficiency(self) -> DataFrame:
        return M.efficiency_from_summary(self.eligible, M.E4)

    @cached_property
    def popularity(self) -> DataFrame:
        return M.popularity_from_summary(self.eligible)

    @cached_property
    def latest_stats(self) -> DataFrame:
        t = self.tables
        return latest_seller_stats(t.seller_stats, t.members, t.profiles)

    @cached_property
    def ad(self) -> DataFrame:
        return M.ad_efficiency(self.latest_stats, self.tables.category_labels, self.efficiency)

    # -- assembly -----------------------------------------------------------
    @cached_property
    def account_metrics(self) -> DataFrame:
        """Every eligible account with its six metrics, NULL where undefined (ad efficiency before any default)."""
        interval = M.upload_interval()
        own = self.eligible.select("acnt_id", "acnt_nm", "influencer_scale_type",
                                   (F.lit(100.0) / interval).alias("activity_score"),
                                   M.efficiency_column(M.E4).alias("avg_post_efficiency"))
        ad = self.ad.select("acnt_id", "ad_efficiency", F.lit(True).alias("has_ad"))
        return (own.join(M.follower_growth(self.follower_pair_all).select("acnt_id", "follow_growth_rate"), "acnt_id", "left")
                .join(self.net_flow_all.select("acnt_id", "follower_retention_rate"), "acnt_id", "left")
                .join(self.popularity, "acnt_id", "left")
                .join(ad, "acnt_id", "left")
                .select(*SCORECARD_COLUMNS, "has_ad"))

    @cached_property
    def scorecard(self) -> DataFrame:
        """Unscaled scorecard; an account without an ad-efficiency row counts 0."""
        card = drop_non_finite(self.account_metrics, REQUIRED_METRICS)
        return (card.withColumn("ad_efficiency", F.when(F.col("has_ad"), F.col("ad_efficiency")).otherwise(F.lit(0.0)))
                .select(*SCORECARD_COLUMNS))

    @cached_property
    def with_interest(self) -> DataFrame:
        t = self.tables
        return self.scorecard.join(interest_by_account(t.members, t.sellers), "acnt_id", "inner")

    @cached_property
    def enriched(self) -> DataFrame:
        return attach_categories(self.with_interest, self.tables.category_labels)

    @cached_property
    def scores(self) -> DataFrame:
        scaled = scale_peers(self.enriched, CONNECTED_METRICS)
        return attach_members(scaled, self.tables.members).select(*CONNECTED_SCORE_COLUMNS)
