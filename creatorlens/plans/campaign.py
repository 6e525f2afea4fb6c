"""Campaign reports: shop campaign orders relative to a creator's engagement.

Campaign results are keyed by the handle the campaign was booked under, so
they join the public job's accounts on the earlier-profile handle, exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import safe_div
from creatorlens.operators import metrics as M
from creatorlens.operators.members import account_categories
from creatorlens.operators.ranking import global_positions, top_k_per_group
from creatorlens.operators.scaling import scale_over_all
from creatorlens.plans.public import PublicRun

SHORTLIST_SIZE = 10

CAMPAIGN_METRICS = ("avg_calendar_interval", "follow_growth_rate", "follower_total_engagement",
                    "follower_retention_rate", "avg_post_efficiency", "campaign_efficiency_per_post")


def campaign_totals(campaigns: DataFrame) -> DataFrame:
    """Orders and revenue summed over each handle's campaigns."""
    return campaigns.groupBy("acnt_nm").agg(F.sum("total_order_cnt").alias("total_order_cnt"),
                                            F.sum("total_revenue").alias("total_revenue"))


@dataclass
class CampaignReport:
    """Campaign metrics over the public job's eligible accounts."""

    public: PublicRun

    @cached_property
    def totals(self) -> DataFrame:
        """Eligible accounts with post efficiency and at least one campaign under their handle."""
        accounts = self.public.accounts.select("acnt_id", "acnt_nm")
        return (self.public.efficiency.join(accounts, "acnt_id", "inner")
                .join(campaign_totals(self.public.tables.campaigns), "acnt_nm", "inner"))

    @cached_property
    def efficiency(self) -> DataFrame:
        """Campaign orders per unit of post efficiency."""
        return self.totals.select("acnt_id", "acnt_nm", "total_order_cnt", "total_revenue", "avg_post_efficiency",
                                  safe_div(F.col("total_order_cnt"), F.col("avg_post_efficiency"))
                                  .alias("campaign_efficiency"))

    @cached_property
    def per_post(self) -> DataFrame:
        """Orders relative to mean engagement per post: ((orders / m) * 25) * 100."""
        per_post = (M.filled_total("like_cnt") + M.filled_total("cmnt_cnt")).cast("double") / F.col("rows")
        m = self.public.eligible.select("acnt_id", (per_post / F.lit(float(M.POSTS_PER_WINDOW))).alias("_m"))
        eff = safe_div(F.col("total_order_cnt"), F.col("_m")) * F.lit(float(M.POSTS_PER_WINDOW)) * F.lit(100.0)
        return (self.totals.join(m, "acnt_id", "left")
                .select("acnt_id", "acnt_nm", eff.alias("campaign_efficiency_per_post")))

    @cached_property
    def follower_engagement(self) -> DataFrame:
        totals = M.engagement_from_summary(self.public.eligible, M.E2)
        return M.follower_engagement(totals, self.public.accounts)

    @cached_property
    def by_engagement(self) -> DataFrame:
        """Orders per unit of follower engagement."""
        return (self.totals.join(self.follower_engagement, "acnt_id", "inner")
                .select("acnt_id", "acnt_nm", safe_div(F.col("total_order_cnt"), F.col("follower_total_engagement"))
                        .alias("efficiency_by_engagement")))

    @cached_property
    def leaderboard(self) -> DataFrame:
        """Accounts by campaign efficiency, best first; ties by account id."""
        rows = self.efficiency.filter(F.col("campaign_efficiency").isNotNull())
        ranked = global_positions(rows, [F.col("campaign_efficiency").desc(), F.col("acnt_id").asc()])
        return ranked.select("position", "acnt_id", "acnt_nm", "campaign_efficiency")

    def shortlist(self, k: int = SHORTLIST_SIZE) -> DataFrame:
        """Per main category, the ``k`` creators with the highest campaign efficiency (ties by account id)."""
        cats = account_categories(self.public.tables.category_labels).filter(F.col("main_category").isNotNull())
        rows = (self.efficiency.filter(F.col("campaign_efficiency").isNotNull())
                .join(cats.select("acnt_id", "main_category"), "acnt_id", "inner"))
        top = top_k_per_group(rows, ["main_category"], [F.col("campaign_efficiency").desc(), F.col("acnt_id").asc()], k)
        return top.select("main_category", F.col("position").cast("int").alias("position"), "acnt_id", "acnt_nm",
                          "campaign_efficiency")

    @cached_property
    def scorecard(self) -> DataFrame:
        """Six metrics per creator scaled 0..5 over all creators; frequent posting scores high."""
        pub = self.public
        rows = (self.efficiency.select("acnt_id", "acnt_nm")
                .join(M.calendar_activity_from_summary(pub.eligible).select("acnt_id", "avg_calendar_interval"), "acnt_id")
                .join(pub.growth.select("acnt_id", "follow_growth_rate"), "acnt_id")
                .join(self.follower_engagement, "acnt_id")
                .join(pub.retention.select("acnt_id", "follower_retention_rate"), "acnt_id")
                .join(pub.efficiency, "acnt_id")
                .join(self.per_post.select("acnt_id", "campaign_efficiency_per_post"), "acnt_id"))
        for c in CAMPAIGN_METRICS:
            rows = rows.filter(F.col(c).isNotNull())
        scaled = scale_over_all(rows, CAMPAIGN_METRICS, 0.0, 5.0, constant=0.0)
        interval = F.lit(5.0) - F.col("avg_calendar_interval")
        return scaled.select("acnt_id", "acnt_nm", interval.alias("upload_interval_score"), *CAMPAIGN_METRICS[1:])
