"""Named queries over a folder of creator feeds.

Each function takes a SparkSession and the folder holding the feed tables
(``<root>/<table>.parquet``) and returns a DataFrame with a fixed column order.
The run dates are those of the standard weekly report: the public job compares
the ISO weeks before 2 January 2025, the connected job the loads of 1 and
2 January 2025 (run date 8 January).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creatorlens.operators import gains as G
from creatorlens.operators.analysis import account_analysis as _analysis
from creatorlens.operators import members as MB
from creatorlens.operators import metrics as M
from creatorlens.operators.identities import creator_identities as _identities
from creatorlens.operators.jumps import follower_jumps as _jumps
from creatorlens.operators.label_audit import suspect_labels as _suspect_labels
from creatorlens.operators.posting import attribute_orders, member_accounts, post_times
from creatorlens.operators.posting import posting_streaks as _streaks
from creatorlens.operators.scaling import scale_over_all, scale_within_groups
from creatorlens.plans import reports as R
from creatorlens.plans.campaign import CampaignReport
from creatorlens.plans.connected import ConnectedRun
from creatorlens.plans.explain import explain_score_changes as _explain
from creatorlens.plans.public import PublicRun
from creatorlens.plans.rescoring import PeerScoreTable, Rescoring, score_changes
from creatorlens.schemas import PUBLIC_FEEDS, PUBLIC_METRICS
from creatorlens.sources import snapshots as SN
from creatorlens.sources.tables import CreatorTables
from creatorlens.plans.jobs import run_connected_job, run_public_job, score_table_path
from creatorlens.schemas import PUBLIC_SCORE_COLUMNS, SCORE_TABLE_SCHEMA
from creatorlens.session import fresh_dir
from creatorlens.sinks import export_csv, published_runs, read_csv_export, read_scores
from creatorlens.sources import ingest as IN
from creatorlens.sources.feeds import StackedTables
from creatorlens.streaming import jobs as ST

PUBLIC_AS_OF = dt.date(2025, 1, 2)
CONNECTED_AS_OF = dt.date(2025, 1, 8)
COMPLETENESS_AS_OF = dt.date(2025, 1, 7)
WEEKS_BACK = 2


def _public(spark: SparkSession, root: str, as_of: dt.date = PUBLIC_AS_OF) -> PublicRun:
    return PublicRun.for_date(CreatorTables(spark, root), as_of, WEEKS_BACK)


def _connected(spark: SparkSession, root: str, as_of: dt.date = CONNECTED_AS_OF) -> ConnectedRun:
    return ConnectedRun.for_date(CreatorTables(spark, root), as_of)


# -- preparation and snapshots ---------------------------------------------------
def prepare_public(spark: SparkSession, root: str) -> DataFrame:
    """Eligible public post rows with hidden counts filled, earlier-profile followers and tier."""
    return _public(spark, root).prepared


def prepare_connected(spark: SparkSession, root: str) -> DataFrame:
    """Eligible connected post rows with hidden counts filled, followers, handle and tier."""
    return _connected(spark, root).prepared


def post_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """Later-week public post rows joined to counts, earlier profile and earlier follower series."""
    return _public(spark, root).post_facts


def weekly_snapshot_pair(spark: SparkSession, root: str) -> DataFrame:
    """The earlier and later ISO week each weekly feed compares, for two run dates."""
    t = CreatorTables(spark, root)
    feeds = {name: t.table(name) for name in PUBLIC_FEEDS}
    return (SN.weekly_snapshot_pair(feeds, dt.date(2025, 1, 2), WEEKS_BACK)
            .unionByName(SN.weekly_snapshot_pair(feeds, dt.date(2025, 1, 7), WEEKS_BACK)))


def daily_snapshot_pair(spark: SparkSession, root: str) -> DataFrame:
    """Follower-series rows loaded seven ('prev') and six ('cur') days before the run date."""
    return SN.daily_snapshot_pair(CreatorTables(spark, root).profile_series.drop("year", "week"), CONNECTED_AS_OF)


def snapshot_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every expected weekly and daily snapshot of each feed."""
    t = CreatorTables(spark, root)
    weeks = SN.candidate_weeks(COMPLETENESS_AS_OF, 4)
    days = [COMPLETENESS_AS_OF - dt.timedelta(days=i) for i in range(8)]
    return SN.snapshot_completeness(spark, {n: t.table(n) for n in PUBLIC_FEEDS},
                                    {n: t.table(n) for n in ("profile_insights", "post_insights", "follow_flows")},
                                    weeks, days)


# -- public metrics ----------------------------------------------------------------
def activity_score_public(spark: SparkSession, root: str) -> DataFrame:
    """Mean whole-day posting gap and activity score of eligible public accounts."""
    return _public(spark, root).activity


def activity_calendar_days(spark: SparkSession, root: str) -> DataFrame:
    """Mean calendar-day posting gap and its activity score (no zero replacement)."""
    return M.calendar_activity_from_summary(_public(spark, root).eligible)


def activity_variants(spark: SparkSession, root: str) -> DataFrame:
    """Span, damped and linear posting-activity variants."""
    return M.activity_variants_from_summary(_public(spark, root).eligible)


def follower_growth(spark: SparkSession, root: str) -> DataFrame:
    """Follower growth in percent between the two weekly series snapshots."""
    return _public(spark, root).growth


def follower_growth_log(spark: SparkSession, root: str) -> DataFrame:
    """Follower growth on a log scale."""
    return M.follower_growth_log(_public(spark, root).follower_pair)


def follower_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of earlier followers estimated to remain, from the net change."""
    return _public(spark, root).retention


def post_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-post likes and comments per hundred followers."""
    return _public(spark, root).efficiency


def follower_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Likes and comments per post scaled to lifetime posts, per hundred followers."""
    return R.public_follower_engagement(_public(spark, root))


def post_count_delta(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime posts added between the two weekly profile snapshots."""
    run = _public(spark, root)
    prev, cur = run.weeks["profiles"]
    return R.post_count_delta(run.tables.profiles, prev, cur)


# -- connected metrics ---------------------------------------------------------------
def activity_score_connected(spark: SparkSession, root: str) -> DataFrame:
    """Mean whole-day posting gap and activity score of eligible connected accounts."""
    return _connected(spark, root).activity


def follower_growth_connected(spark: SparkSession, root: str) -> DataFrame:
    """Follower growth in percent between the two daily loads."""
    return _connected(spark, root).growth


def follower_net_flow(spark: SparkSession, root: str) -> DataFrame:
    """Unfollow rate, net gain and net gain per follower from the later day's flows."""
    return _connected(spark, root).net_flow.drop("fol_cur")


def loyalty_variants(spark: SparkSession, root: str) -> DataFrame:
    """Alternative loyalty ratios from one day's follows, unfollows and followers."""
    return M.loyalty_variants(_connected(spark, root).net_flow)


def churn_band(spark: SparkSession, root: str) -> DataFrame:
    """Ratio of unfollows to new follows and its churn band."""
    return M.churn_band(_connected(spark, root).net_flow)


def pivot_follow_flows(spark: SparkSession, root: str) -> DataFrame:
    """Mean new follows and unfollows per (account, day, handle)."""
    return M.pivot_follow_flows(CreatorTables(spark, root).follow_flows)


def post_efficiency_connected(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-post likes, comments, saves and shares per hundred followers."""
    return _connected(spark, root).efficiency


def post_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-post engagement per hundred views, zero-view posts skipped."""
    return _connected(spark, root).popularity


def post_popularity_floor(spark: SparkSession, root: str) -> DataFrame:
    """Post popularity counting a zero-view post as one view."""
    return M.post_popularity(_connected(spark, root).prepared, "one")


def follower_engagement_variants(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per post per hundred followers, by lifetime and by observed posts."""
    return R.connected_engagement_variants(_connected(spark, root))


def ad_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Latest shop orders per unit of connected post efficiency."""
    return _connected(spark, root).ad


# -- members, labels, handles ----------------------------------------------------------
def latest_seller_stats(spark: SparkSession, root: str) -> DataFrame:
    """Latest shop statistics of each known creator member, ties kept."""
    t = CreatorTables(spark, root)
    return MB.latest_seller_stats(t.seller_stats, t.members, t.profiles)


def member_labels(spark: SparkSession, root: str) -> DataFrame:
    """Creator members with the labels of their connected account."""
    t = CreatorTables(spark, root)
    return MB.member_labels(t.members, t.category_labels)


def member_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Member id, login and connection flag per crawled handle, with publishing defaults."""
    t = CreatorTables(spark, root)
    return MB.member_lookup(t.profiles.select("acnt_nm"), t.members)


def resolve_handles(spark: SparkSession, root: str) -> DataFrame:
    """Bare handle of each member's typed handle or profile URL."""
    return MB.resolve_handles(CreatorTables(spark, root).members)


def canonicalize_interests(spark: SparkSession, root: str) -> DataFrame:
    """Canonical interest categories and primary interest of creator members."""
    t = CreatorTables(spark, root)
    return MB.canonicalize_interests(t.members, t.sellers)


def account_categories(spark: SparkSession, root: str) -> DataFrame:
    """One category label per account, with the number of label rows."""
    return MB.account_categories(CreatorTables(spark, root).category_labels)


def handle_history(spark: SparkSession, root: str) -> DataFrame:
    """Every handle an account was seen under, first and last sighting, and feeds showing it."""
    t = CreatorTables(spark, root)
    return MB.handle_history(t.profiles, t.profile_insights, t.post_insights, t.follow_flows, t.category_labels)


# -- scorecards and scores ---------------------------------------------------------------
def public_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Unscaled public metrics of eligible accounts with all four defined."""
    return _public(spark, root).scorecard


def connected_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Unscaled connected metrics of eligible accounts; missing ad efficiency counts 0."""
    return _connected(spark, root).scorecard


def score_public_with_ads(spark: SparkSession, root: str) -> DataFrame:
    """Public scorecard with ad efficiency, accounts without it dropped."""
    run = _public(spark, root)
    t = run.tables
    ad = M.ad_efficiency(MB.latest_seller_stats(t.seller_stats, t.members, t.profiles), t.category_labels,
                         run.efficiency)
    return (run.scorecard.join(ad.select("acnt_id", "ad_efficiency"), "acnt_id", "inner")
            .filter(F.col("ad_efficiency").isNotNull()))


def scale_log(spark: SparkSession, root: str) -> DataFrame:
    """Public peer scaling on ln(1 + x)."""
    rows = _public(spark, root).enriched
    return scale_within_groups(rows, PUBLIC_METRICS, ("main_category", "influencer_scale_type"), log=True).select(
        "acnt_id", "main_category", "influencer_scale_type", *PUBLIC_METRICS)


def scale_reversed(spark: SparkSession, root: str) -> DataFrame:
    """Public peer scaling with activity flipped (5 - s)."""
    rows = _public(spark, root).enriched
    return scale_within_groups(rows, PUBLIC_METRICS, ("main_category", "influencer_scale_type"),
                               reverse=("activity_score",)).select(
        "acnt_id", "main_category", "influencer_scale_type", *PUBLIC_METRICS)


def scale_global(spark: SparkSession, root: str) -> DataFrame:
    """Public metrics scaled 0..5 over all creators."""
    rows = _public(spark, root).scorecard
    return scale_over_all(rows, PUBLIC_METRICS, 0.0, 5.0, constant=0.0).select("acnt_id", *PUBLIC_METRICS)


def scale_by_tier(spark: SparkSession, root: str) -> DataFrame:
    """Public metrics scaled 1..5 within size tier only (constant groups 1.0)."""
    rows = _public(spark, root).scorecard
    return scale_within_groups(rows, PUBLIC_METRICS, ("influencer_scale_type",), constant=1.0).select(
        "acnt_id", "influencer_scale_type", *PUBLIC_METRICS)


def scale_by_interest(spark: SparkSession, root: str) -> DataFrame:
    """Public metrics scaled 1..5 within (primary interest, tier)."""
    rows = _public(spark, root).enriched
    return scale_within_groups(rows, PUBLIC_METRICS, ("main_interest_category", "influencer_scale_type")).select(
        "acnt_id", "main_interest_category", "influencer_scale_type", *PUBLIC_METRICS)


def peer_group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size and metric range of each public peer group."""
    return R.peer_group_summary(_public(spark, root).enriched)


def approx_metric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate efficiency quartiles inside each public peer group."""
    return R.approx_metric_quantiles(_public(spark, root).enriched)


# -- campaign reports ----------------------------------------------------------------------
def campaign_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Campaign orders per unit of post efficiency."""
    return CampaignReport(_public(spark, root)).efficiency


def campaign_efficiency_per_post(spark: SparkSession, root: str) -> DataFrame:
    """Campaign orders relative to mean engagement per post."""
    return CampaignReport(_public(spark, root)).per_post


def campaign_efficiency_by_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Campaign orders per unit of follower engagement."""
    return CampaignReport(_public(spark, root)).by_engagement


def campaign_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Accounts ranked by campaign efficiency, best first."""
    return CampaignReport(_public(spark, root)).leaderboard


def campaign_partner_shortlist(spark: SparkSession, root: str) -> DataFrame:
    """Per main category, the ten creators with the highest campaign efficiency."""
    return CampaignReport(_public(spark, root)).shortlist()


def campaign_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Six campaign and public metrics scaled 0..5 over all creators."""
    return CampaignReport(_public(spark, root)).scorecard


# -- audits and reports --------------------------------------------------------------------
def account_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts left after each stage of the public job."""
    return R.account_funnel(_public(spark, root))


def connected_account_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct accounts left after each stage of the connected job."""
    return R.connected_account_funnel(_connected(spark, root))


def hidden_likes_report(spark: SparkSession, root: str) -> DataFrame:
    """Hidden like counts by size tier, before filling."""
    return R.hidden_likes_report(_public(spark, root))


def exclude_hidden_likes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with no hidden like count and a mean above 1."""
    return R.exclude_hidden_likes(_public(spark, root))


def impute_group_median(spark: SparkSession, root: str) -> DataFrame:
    """Post rows with hidden likes replaced by the account's exact median."""
    return R.impute_group_median(_public(spark, root))


def account_median_likes(spark: SparkSession, root: str) -> DataFrame:
    """Exact median visible like count per account."""
    return R.account_median_likes(_public(spark, root))


def account_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-account totals of filled likes and comments with profile constants."""
    return R.account_totals(_public(spark, root))


def tier_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Size tier of every crawled account under both schemes."""
    return R.tier_assignment(CreatorTables(spark, root).profiles)


def tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Scored public creators per tier under both schemes."""
    return R.tier_distribution(_public(spark, root))


def tier_engagement_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean likes, shares, saves and views per post of scored connected creators by tier."""
    return R.tier_engagement_profile(_connected(spark, root))


def metric_audit(spark: SparkSession, root: str) -> DataFrame:
    """Eligible accounts per job and metric with the metric defined or not."""
    return R.metric_audit(_public(spark, root), _connected(spark, root))


def snapshot_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct keys and exact repeats per weekly snapshot."""
    t = CreatorTables(spark, root)
    return R.snapshot_duplicate_audit({n: t.table(n) for n in PUBLIC_FEEDS})


def late_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts describing a day outside their weekly partition."""
    return R.late_counts_report(CreatorTables(spark, root).post_counts)


def handle_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Scored public creators whose member matches only after cleaning the handle."""
    return R.handle_match_audit(_public(spark, root))


def approx_distinct_per_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts (posts for counts) per weekly snapshot."""
    t = CreatorTables(spark, root)
    return R.approx_distinct_per_snapshot({n: t.table(n) for n in PUBLIC_FEEDS})


def approx_distinct_posts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct posts per connected account."""
    return R.approx_distinct_posts(CreatorTables(spark, root).post_insights)



# -- jobs that publish, land or stream (output below the session's shared folder) -------------
def score_public(spark: SparkSession, root: str) -> DataFrame:
    """Run the public job for its standard date and return the published rows."""
    return run_public_job(spark, root, PUBLIC_AS_OF)[0]


def score_connected(spark: SparkSession, root: str) -> DataFrame:
    """Run the connected job for its standard date and return the published rows."""
    return run_connected_job(spark, root, CONNECTED_AS_OF)[0]


def publish_scores(spark: SparkSession, root: str) -> DataFrame:
    """Run both jobs and return their rows in the score table."""
    run_public_job(spark, root, PUBLIC_AS_OF)
    run_connected_job(spark, root, CONNECTED_AS_OF)
    return read_scores(spark, score_table_path(spark, root), [(PUBLIC_AS_OF, "public"), (CONNECTED_AS_OF, "connected")])


def export_scores_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export the public scores as CSV and read them back."""
    scores, _ = run_public_job(spark, root, PUBLIC_AS_OF)
    path = fresh_dir(spark, "public_scores_csv")
    export_csv(scores, path)
    schema = StructType([f for f in SCORE_TABLE_SCHEMA.fields if f.name in PUBLIC_SCORE_COLUMNS])
    return read_csv_export(spark, path, schema).select(*PUBLIC_SCORE_COLUMNS)


def ingest_public_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Land the weekly feeds with a quarantine; counts per partition."""
    return IN.ingest_public_snapshots(spark, root, fresh_dir(spark, "landing_public"))


def ingest_connected_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Land the daily feeds with a quarantine; counts per partition."""
    return IN.ingest_connected_snapshots(spark, root, fresh_dir(spark, "landing_connected"))


def scorecard_of_copies(spark: SparkSession, root: str, copies: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Unscaled public scorecard over feeds that arrive in several copies (per copy, its tables by name)."""
    return PublicRun.for_date(StackedTables(spark, root, copies), PUBLIC_AS_OF, WEEKS_BACK).scorecard


def score_all_feeds(spark: SparkSession, root: str, copies: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Public scores over feeds that arrive in several copies, members or not, published under a job name of their own.

    Rows that arrive in two copies count once: the job takes one row per account, day and post.
    """
    return run_public_job(spark, root, PUBLIC_AS_OF, tables=StackedTables(spark, root, copies), job="public_all_feeds",
                          members_only=False)[0]


FIRST_COUNTS = dt.datetime(2025, 1, 2)


def rescore_changed(spark: SparkSession, root: str) -> DataFrame:
    """Publish scores from the first loads of counts, bring them up to date with later ones and list what changed."""
    table = PeerScoreTable(spark, fresh_dir(spark, "peer_scores"))
    job = Rescoring(CreatorTables(spark, root), PUBLIC_AS_OF, table, WEEKS_BACK)
    job.publish(before=FIRST_COUNTS)
    job.update(since=FIRST_COUNTS)
    return score_changes(table.read(1), table.read())


def _stream(spark: SparkSession, root: str, table: str, start, current) -> DataFrame:
    base = fresh_dir(spark, f"stream_{table}")
    ST.run_to_end(start(spark, root, f"{base}/log", f"{base}/checkpoint", file_glob=f"{table}.parquet"))
    return current(spark, f"{base}/log")


def stream_post_insights_latest(spark: SparkSession, root: str) -> DataFrame:
    """Stream post insights and return the current rows per post."""
    return _stream(spark, root, "post_insights", ST.start_post_insights_latest, ST.current_post_insights)


def stream_follow_flows_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stream follow flows and return the current daily pivot."""
    return _stream(spark, root, "follow_flows", ST.start_follow_flows_daily, ST.current_follow_flows)


def stream_profile_series_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the follower series and return one current row per account and day."""
    return _stream(spark, root, "profile_series", ST.start_profile_series_upsert, ST.current_profile_series)


# -- creators over time ------------------------------------------------------------
FORECAST_AS_OF = dt.date(2025, 1, 4)
FRESH_SINCE = dt.date(2025, 1, 1)


def creator_identities(spark: SparkSession, root: str) -> DataFrame:
    """One creator id for accounts, handles and members linked by renames, connections and typed handles."""
    t = CreatorTables(spark, root)
    seen = MB.handle_sightings(t.profiles, t.profile_insights, t.post_insights, t.follow_flows, t.category_labels)
    return _identities(seen, t.members)


def follower_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Every follower change and how far it stands out among accounts of its size tier."""
    return _jumps(ST.series_rows(CreatorTables(spark, root).profile_series))


def account_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Followers, engagement, best hour, strongest posts and hashtags of every connected account."""
    t = CreatorTables(spark, root)
    return _analysis(t.post_insights, ST.series_rows(t.profile_series))


def explain_score_changes(spark: SparkSession, root: str) -> DataFrame:
    """How much of each change between two weekly runs came from the creator and how much from the peers."""
    return _explain(_public(spark, root), _public(spark, root, PUBLIC_AS_OF + dt.timedelta(weeks=1)))


def account_daily_gains(spark: SparkSession, root: str) -> DataFrame:
    """Likes, comments, shares, saves and views each connected account gained per load day."""
    return G.account_daily_gains(CreatorTables(spark, root).post_insights)


def forecast_post_likes(spark: SparkSession, root: str) -> DataFrame:
    """Likes that posts of the last days will have three days on; logs the error on earlier loads."""
    return G.forecast_post_likes(CreatorTables(spark, root).post_insights, FORECAST_AS_OF, FRESH_SINCE)[0]


def posting_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each creator's unbroken spells of posting and the pauses between them."""
    t = CreatorTables(spark, root)
    return _streaks(post_times(t.posts, t.post_insights))


def order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Shop orders credited to the creator's posts of the week before; logs those without a post."""
    t = CreatorTables(spark, root)
    return attribute_orders(t.seller_stats, member_accounts(t.members, t.profiles), post_times(t.posts, t.post_insights))[0]


def suspect_labels(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose captions speak for another category than their label; logs how many planted errors are found."""
    t = CreatorTables(spark, root)
    return _suspect_labels(t.category_labels, t.posts, t.post_insights)[0]


HISTORY_RUNS = (dt.date(2025, 1, 2), dt.date(2025, 1, 7))


def score_history(spark: SparkSession, root: str) -> DataFrame:
    """Follow each creator's public scores across every published run; the standard runs are published if missing."""
    table = score_table_path(spark, root)
    done = {(as_of, job) for as_of, job, _ in published_runs(spark, table)}
    for as_of in HISTORY_RUNS:
        if (as_of, "public") not in done:
            run_public_job(spark, root, as_of, table)
    published = read_scores(spark, table).filter(F.col("job") == "public")
    return R.score_history(published, PUBLIC_METRICS).select(
        "job", "acnt_id", "metric", "as_of", "score", "previous_score", "change")


__all__ = [name for name in dir() if not name.startswith("_") and callable(globals()[name])
           and getattr(globals()[name], "__module__", "") == __name__]
