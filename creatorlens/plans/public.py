"""Public job: creators seen only through the weekly public crawl.

Reads the earlier and later weekly snapshot of profiles, follower series, posts
and post counts; keeps not-connected accounts with posts and visible likes;
fills hidden counts; computes posting activity, follower growth, follower
retention and post efficiency; attaches the member's interest and the
account's category; and scales every metric 1..5 among peers of the same
category and size tier.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import DEFAULT_INTEREST
from creatorlens.operators.cleaning import drop_non_finite, latest_per_key
from creatorlens.operators import metrics as M
from creatorlens.operators.members import connected_member_ids, interest_by_handle
from creatorlens.plans.common import (attach_categories, attach_members, eligible_accounts, fill_post_rows,
                                      latest_profiles, latest_series, post_summary, scale_peers, with_tier)
from creatorlens.schemas import PUBLIC_FEEDS, PUBLIC_METRICS, PUBLIC_SCORE_COLUMNS
from creatorlens.sources.snapshots import Week, choose_weeks, in_week
from creatorlens.sources.tables import CreatorTables

PUBLIC_FILL = ("like_cnt", "cmnt_cnt")
NOT_CONNECTED = "N"

PREPARED_COLUMNS = ("acnt_id", "media_id", "media_cn", "reg_dt", "like_cnt", "cmnt_cnt", "follower_cnt",
                    "influencer_scale_type")
SCORECARD_COLUMNS = ("acnt_id", "acnt_nm", "influencer_scale_type") + PUBLIC_METRICS


@dataclass
class PublicRun:
    """The public job's plan for one pair of weekly snapshots; every frame is lazy.

    ``counts`` takes the place of the weekly counts: one row per post (media_id, like_cnt, cmnt_cnt). ``only`` limits
    the run to some accounts (acnt_id). Without ``members_only`` creators who never joined the shop are
    scored too, and everyone has the default interest.
    """

    tables: CreatorTables
    weeks: dict[str, tuple[Week, Week]]
    counts: DataFrame | None = None
    only: DataFrame | None = None
    members_only: bool = True

    @classmethod
    def for_date(cls, tables: CreatorTables, as_of: dt.date, weeks_back: int = 2, **options) -> "PublicRun":
        """Choose each feed's two latest weeks before ``as_of`` (fails early when one lacks a week)."""
        feeds = {name: tables.table(name) for name in PUBLIC_FEEDS
                 if name != "post_counts" or options.get("counts") is None}
        return cls(tables, choose_weeks(feeds, as_of, weeks_back), **options)

    def snapshot(self, name: str, which: int) -> DataFrame:
        return in_week(getattr(self.tables, name), self.weeks[name][which])

    # -- inputs -------------------------------------------------------------
    @cached_property
    def prev_profiles(self) -> DataFrame:
        """Earlier-week profile per account (latest collection day in the week)."""
        return latest_profiles(self.snapshot("profiles", 0))

    @cached_property
    def cohort(self) -> DataFrame:
        """Not-connected accounts with a non-zero lifetime post count, with earlier-profile attributes."""
        accounts = with_tier(self.prev_profiles
                             .filter((F.col("acnt_conn_yn") == NOT_CONNECTED) & (F.col("media_cnt") != 0))
                             .select("acnt_id", "acnt_nm", "follower_cnt", "media_cnt"))
        return accounts if self.only is None else accounts.join(self.only, "acnt_id", "left_semi")

    @cached_property
    def cur_counts(self) -> DataFrame:
        """Later-week like and comment counts, one row per post (latest collection day)."""
        if self.counts is not None:
            return self.counts
        return (latest_per_key(self.snapshot("post_counts", 1), ["media_id"], ["base_ymd"])
                .select("media_id", "like_cnt", "cmnt_cnt"))

    @cached_property
    def cohort_posts(self) -> DataFrame:
        """Later-week posts of the cohort, one per (account, post, caption), with its earliest time.

        Repeats are dropped before the join on the account, so the aggregate spreads an
        account's posts over all tasks instead of inheriting the join's partitioning.
        """
        return (self.snapshot("posts", 1).groupBy("acnt_id", "media_id", "media_cn")
                .agg(F.min("reg_dt").alias("reg_dt"))
                .join(self.cohort.select("acnt_id"), "acnt_id", "left_semi"))

    @cached_property
    def raw_post_rows(self) -> DataFrame:
        """Later-week posts of the cohort, one per (account, post, caption), with their counts, unfilled."""
        return self.cohort_posts.join(self.cur_counts, "media_id", "left")

    @cached_property
    def eligible(self) -> DataFrame:
        """Per-account post summary of eligible accounts with their earlier-profile attributes.

        One aggregate over the post rows gives eligibility, the fill means,
        activity and efficiency, so the scorecard reads the posts once.
        """
        return eligible_accounts(post_summary(self.raw_post_rows, PUBLIC_FILL), self.cohort)

    @cached_property
    def accounts(self) -> DataFrame:
        """Eligible accounts with their earlier-profile handle, followers, post count and tier."""
        return self.eligible.select("acnt_id", "acnt_nm", "follower_cnt", "media_cnt", "influencer_scale_type")

    @cached_property
    def prepared(self) -> DataFrame:
        """Eligible post rows with hidden counts filled and earlier-profile followers and tier."""
        return fill_post_rows(self.raw_post_rows, self.eligible, PUBLIC_FILL,
                              ("follower_cnt", "influencer_scale_type")).select(*PREPARED_COLUMNS)

    # -- metrics ------------------------------------------------------------
    @cached_property
    def follower_pair_all(self) -> DataFrame:
        """Earlier and later follower counts of every account present in both weekly series snapshots."""
        prev = latest_series(self.snapshot("profile_series", 0))
        cur = latest_series(self.snapshot("profile_series", 1))
        return M.follower_pair(prev, cur)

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
    def retention(self) -> DataFrame:
        return M.follower_retention(self.follower_pair)

    @cached_property
    def efficiency(self) -> DataFrame:
        return M.efficiency_from_summary(self.eligible, M.E2)

    # -- assembly -----------------------------------------------------------
    @cached_property
    def account_metrics(self) -> DataFrame:
        """Every eligible account with its four metrics, NULL where undefined (account grain).

        Activity and efficiency come straight from the account summary; growth
        and retention from the follower pair, in one branch.
        """
        interval = M.upload_interval()
        own = self.eligible.select("acnt_id", "acnt_nm", "influencer_scale_type",
                                   (F.lit(100.0) / interval).alias("activity_score"),
                                   M.efficiency_column(M.E2).alias("avg_post_efficiency"))
        followers = M.follower_change_metrics(self.follower_pair_all)
        return own.join(followers, "acnt_id", "left").select(*SCORECARD_COLUMNS)

    @cached_property
    def scorecard(self) -> DataFrame:
        """Unscaled scorecard: accounts with all four metrics defined and finite."""
        return drop_non_finite(self.account_metrics, PUBLIC_METRICS)

    @cached_property
    def post_facts(self) -> DataFrame:
        """Denormalised later-week post rows of the cohort: counts, earlier profile and earlier series values.

        Posts without counts, and accounts without an earlier series row, drop out (inner joins).
        """
        series = latest_series(self.snapshot("profile_series", 0)).select(
            "acnt_id", F.col("base_ymd").alias("series_base_ymd"), F.col("follower_cnt").alias("series_follower_cnt"),
            F.col("media_cnt").alias("series_media_cnt"))
        accounts = self.cohort.join(series, "acnt_id", "inner")  # first, so that the posts meet accounts only once
        return (self.cohort_posts.join(self.cur_counts, "media_id", "inner").join(accounts, "acnt_id", "inner")
                .select("acnt_id", "media_id", "media_cn", "reg_dt", "like_cnt", "cmnt_cnt", "acnt_nm", "follower_cnt",
                        "media_cnt", "influencer_scale_type", "series_base_ymd", "series_follower_cnt",
                        "series_media_cnt"))

    @cached_property
    def with_interest(self) -> DataFrame:
        """Scorecard rows of creators with a public shop member (matched on the cleaned handle), or of all."""
        if not self.members_only:
            return self.scorecard.withColumn("main_interest_category", F.lit(DEFAULT_INTEREST))
        t = self.tables
        return self.scorecard.join(interest_by_handle(t.members, t.sellers), "acnt_nm", "inner")

    @cached_property
    def enriched(self) -> DataFrame:
        """Unscaled rows with interest and category (labels of connected accounts ignored)."""
        t = self.tables
        return attach_categories(self.with_interest, t.category_labels, connected_member_ids(t.members))

    @cached_property
    def scores(self) -> DataFrame:
        """The published public scores: metrics scaled 1..5 among peers, with member details."""
        scaled = scale_peers(self.enriched, PUBLIC_METRICS)
        return attach_members(scaled, self.tables.members).select(*PUBLIC_SCORE_COLUMNS)
