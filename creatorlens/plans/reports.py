"""Reports and audits around the scoring jobs: funnels, tiers, hidden likes, duplicates, sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import is_finite, size_tier
from creatorlens.operators import metrics as M
from creatorlens.operators.members import member_lookup, resolve_handles
from creatorlens.plans.common import latest_profiles
from creatorlens.plans.connected import ConnectedRun
from creatorlens.plans.public import PublicRun
from creatorlens.schemas import CONNECTED_METRICS, PUBLIC_METRICS
from creatorlens.session import cut_lineage
from creatorlens.sources.snapshots import in_week, loaded_on


def _stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    parts = [df.select(F.lit(i + 1).alias("stage_no"), F.lit(name).alias("stage"), "acnt_id")
             for i, (name, df) in enumerate(stages)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("stage_no", "stage").agg(F.count_distinct("acnt_id").alias("accounts"))
            .select(F.col("stage_no").cast("int"), "stage", F.col("accounts").cast("bigint")))


def _scored_stages(run: PublicRun | ConnectedRun) -> list[tuple[str, DataFrame]]:
    """The stages from eligibility on. All start from the accounts' metrics, which are stored once."""
    run.account_metrics = cut_lineage(run.account_metrics, "funnel_metrics")
    return [("eligible", run.account_metrics), ("scored", run.scorecard), ("with_interest", run.with_interest),
            ("with_category", run.enriched)]


def account_funnel(run: PublicRun) -> DataFrame:
    """Distinct accounts left after each stage of the public job."""
    prev = run.prev_profiles.filter(F.col("acnt_conn_yn") == "N")
    with_posts = (prev.filter(F.col("media_cnt") != 0)
                  .join(run.snapshot("posts", 1).select("acnt_id"), "acnt_id", "left_semi"))
    return _stage_counts([("cohort", prev), ("with_posts", with_posts), *_scored_stages(run)])


def connected_account_funnel(run: ConnectedRun) -> DataFrame:
    """Distinct accounts left after each stage of the connected job."""
    cohort = loaded_on(run.tables.post_insights, run.cur_day)
    return _stage_counts([("cohort", cohort), *_scored_stages(run)])


def hidden_likes_report(run: PublicRun) -> DataFrame:
    """Share of hidden like counts among public creators of each size tier, before filling."""
    per_account = (run.raw_post_rows.groupBy("acnt_id")
                   .agg(F.count(F.lit(1)).alias("posts"),
                        F.count_if(F.col("like_cnt").isNull()).alias("posts_hidden"))
                   .join(run.cohort.select("acnt_id", "influencer_scale_type"), "acnt_id", "inner"))
    return (per_account.groupBy("influencer_scale_type")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.count_if(F.col("posts_hidden") == F.col("posts")).alias("accounts_all_hidden"),
                 F.sum("posts").alias("posts"), F.sum("posts_hidden").alias("posts_hidden"))
            .withColumn("hidden_share", F.col("posts_hidden") / F.col("posts")))


def exclude_hidden_likes(run: PublicRun) -> DataFrame:
    """Stricter eligibility: no hidden like count on any post and a mean like count above 1."""
    return (run.raw_post_rows.groupBy("acnt_id")
            .agg(F.count(F.lit(1)).alias("post_rows"), F.count_if(F.col("like_cnt").isNull()).alias("_hidden"),
                 F.avg("like_cnt").alias("avg_like_cnt"))
            .filter((F.col("_hidden") == 0) & (F.col("avg_like_cnt") > 1))
            .select("acnt_id", "post_rows", "avg_like_cnt"))


def account_median_likes(run: PublicRun) -> DataFrame:
    """Exact median of visible like counts per account (NULL when none is visible)."""
    return (run.raw_post_rows.groupBy("acnt_id")
            .agg(F.count("like_cnt").alias("visible_posts"), F.median("like_cnt").alias("median_like_cnt")))


def impute_group_median(run: PublicRun) -> DataFrame:
    """Post rows with a hidden like count replaced by the account's exact median (0 when none)."""
    rows = run.raw_post_rows
    med = rows.groupBy("acnt_id").agg(F.median("like_cnt").alias("_med"))
    return (rows.join(med, "acnt_id", "inner")
            .select("acnt_id", "media_id", "media_cn",
                    F.coalesce(F.col("like_cnt").cast("double"), F.col("_med"), F.lit(0.0)).alias("like_cnt")))


def account_totals(run: PublicRun) -> DataFrame:
    """Per account: earlier-profile constants, post rows and summed (filled) likes and comments."""
    return run.eligible.select(
        "acnt_id", "acnt_nm", "follower_cnt", "media_cnt", F.col("rows").alias("post_rows"),
        F.coalesce(M.filled_total("like_cnt"), F.lit(0)).cast("bigint").alias("like_sum"),
        F.coalesce(M.filled_total("cmnt_cnt"), F.lit(0)).cast("bigint").alias("cmnt_sum"))


def tier_assignment(profiles: DataFrame) -> DataFrame:
    """Size tier of every crawled account from its latest profile, under both schemes."""
    latest = latest_profiles(profiles)
    return latest.select("acnt_id", "follower_cnt", size_tier("follower_cnt").alias("influencer_scale_type"),
                         size_tier("follower_cnt", "wide").alias("influencer_scale_type_wide"))


def tier_distribution(run: PublicRun) -> DataFrame:
    """Scored public creators per tier under the default and the wide scheme."""
    acc = run.scorecard.select("acnt_id").join(run.accounts.select("acnt_id", "follower_cnt"), "acnt_id")
    both = (acc.select(F.lit("default").alias("scheme"), size_tier("follower_cnt").alias("tier"), "acnt_id")
            .unionByName(acc.select(F.lit("wide").alias("scheme"), size_tier("follower_cnt", "wide").alias("tier"),
                                    "acnt_id")))
    return both.groupBy("scheme", "tier").agg(F.count_distinct("acnt_id").alias("accounts"))


def tier_engagement_profile(run: ConnectedRun) -> DataFrame:
    """Mean likes, shares, saves and views per post for scored connected creators, per tier."""
    accounts = run.eligible.join(run.scorecard.select("acnt_id"), "acnt_id", "left_semi")
    # Sums per account are enough: hidden counts take the account's mean, and stay out if it hides them all.
    mean = lambda c: F.try_divide(F.sum(M.filled_total(c)).cast("double"), F.sum(F.when(F.col(f"n_{c}") > 0, F.col("rows"))))
    return accounts.groupBy("influencer_scale_type").agg(
        F.sum("rows").alias("posts"), *[mean(c).alias(f"avg_{c}") for c in ("like_cnt", "share_cnt", "save_cnt", "views_cnt")])


def audit_metrics(job: str, account_metrics: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Accounts, and accounts with each metric defined and finite, in one aggregate; one row per metric."""
    counts = account_metrics.agg(F.count(F.lit(1)).alias("accounts"),
                                 *[F.count_if(is_finite(F.col(m))).alias(f"d{i}") for i, m in enumerate(metrics)])
    pairs = ", ".join(f"'{m}', d{i}" for i, m in enumerate(metrics))
    return (counts.selectExpr("accounts", f"stack({len(metrics)}, {pairs}) as (metric, defined)")
            .select(F.lit(job).alias("job"), "metric", "accounts", "defined",
                    (F.col("accounts") - F.col("defined")).alias("undefined")))


def metric_audit(public: PublicRun, connected: ConnectedRun) -> DataFrame:
    """Eligible accounts per job and metric, and how many have the metric defined and finite."""
    return (audit_metrics("public", public.account_metrics, PUBLIC_METRICS)
            .unionByName(audit_metrics("connected", connected.account_metrics, CONNECTED_METRICS)))


def peer_group_summary(enriched: DataFrame, metrics: Sequence[str] = PUBLIC_METRICS) -> DataFrame:
    """Size and range of each peer group's metrics (singleton and constant groups score 3)."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("accounts")]
    for m in metrics:
        aggs += [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}")]
    return enriched.groupBy("main_category", "influencer_scale_type").agg(*aggs)


def approx_metric_quantiles(enriched: DataFrame, metric: str = "avg_post_efficiency",
                            accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of a metric inside each peer group (mergeable sketch per group)."""
    q = F.percentile_approx(metric, [0.25, 0.5, 0.75], accuracy)
    return (enriched.groupBy("main_category", "influencer_scale_type").agg(q.alias("_q"))
            .select("main_category", "influencer_scale_type", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


SNAPSHOT_KEYS = {"profiles": ("acnt_id",), "profile_series": ("acnt_id",),
                 "posts": ("acnt_id", "media_id", "media_cn"), "post_counts": ("media_id",)}


def snapshot_duplicate_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct keys and exact repeats in each weekly snapshot (NULL keys equal)."""
    parts = []
    for name, df in tables.items():
        keys = list(SNAPSHOT_KEYS[name])
        # Counts of equal rows, then of equal keys: one pass, and a NULL week is a group like any other.
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        by_key = distinct.groupBy("year", "week", *keys).agg(F.sum("_copies").alias("_copies"),
                                                             F.count(F.lit(1)).alias("_distinct"))
        parts.append(by_key.groupBy("year", "week")
                     .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
                          F.sum("_distinct").alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "year", "week", "rows", "distinct_keys",
                             (F.col("rows") - F.col("distinct_keys")).alias("extra_key_rows"),
                             (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def iso_monday(year: Column, week: Column) -> Column:
    """Monday of ISO week (year, week): the week of 4 January is week 1."""
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    return F.date_add(F.date_sub(jan4, F.weekday(jan4)), (week - F.lit(1)) * F.lit(7))


def late_counts_report(post_counts: DataFrame) -> DataFrame:
    """Per weekly partition of counts: rows describing a day before its Monday or after its Sunday."""
    monday = iso_monday(F.col("year"), F.col("week"))
    rows = post_counts.select("year", "week", "base_ymd", monday.alias("monday"))
    return (rows.groupBy("year", "week", "monday")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("base_ymd") < F.col("monday")).alias("late_rows"),
                 F.count_if(F.col("base_ymd") > F.date_add(F.col("monday"), 6)).alias("early_rows"),
                 F.min("base_ymd").alias("oldest_base_ymd")))


def handle_match_audit(run: PublicRun) -> DataFrame:
    """Scored public creators whose member matches only after cleaning the typed handle."""
    members = run.tables.members
    card = run.scorecard.select("acnt_id", "acnt_nm")
    raw = members.select(F.col("add1").alias("acnt_nm")).distinct().withColumn("matched_raw", F.lit(True))
    clean = (resolve_handles(members).select(F.col("handle").alias("acnt_nm")).distinct()
             .withColumn("matched_clean", F.lit(True)))
    lookup = member_lookup(card.select("acnt_nm"), members).select("acnt_nm", "member_uid")
    return (card.join(raw, "acnt_nm", "left").join(clean, "acnt_nm", "left").join(lookup, "acnt_nm", "left")
            .select("acnt_id", "acnt_nm", F.coalesce("matched_raw", F.lit(False)).alias("matched_raw"),
                    F.coalesce("matched_clean", F.lit(False)).alias("matched_clean"),
                    F.col("member_uid").alias("member_uid_published")))


def post_count_delta(profiles: DataFrame, prev_week, cur_week) -> DataFrame:
    """Posts each account added between two weekly collections, from its lifetime post count."""
    prev = latest_profiles(in_week(profiles, prev_week)).select("acnt_id", F.col("media_cnt").alias("media_cnt_prev"))
    cur = latest_profiles(in_week(profiles, cur_week)).select("acnt_id", F.col("media_cnt").alias("media_cnt_cur"))
    return (prev.join(cur, "acnt_id", "inner")
            .withColumn("influencer_activity", F.col("media_cnt_cur") - F.col("media_cnt_prev")))


APPROX_KEYS = {"profiles": "acnt_id", "profile_series": "acnt_id", "posts": "acnt_id", "post_counts": "media_id"}


def approx_distinct_per_snapshot(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct accounts (posts for counts) in each weekly snapshot."""
    parts = [df.groupBy("year", "week")
             .agg(F.approx_count_distinct(APPROX_KEYS[name], rsd).cast("double").alias("approx_distinct"))
             .select(F.lit(name).alias("table_name"), "year", "week", "approx_distinct")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_distinct_posts(post_insights: DataFrame, log_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct posts per connected account over all loads.

    The error's standard deviation is about 0.8 % with 2**14 registers, so one of 5 % is not to be expected even among
    millions of accounts. The sketch grows with the account: a few posts take a few bytes.
    """
    return (post_insights.groupBy("acnt_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("media_id", F.lit(log_registers))).cast("double").alias("approx_posts")))


def public_follower_engagement(run: PublicRun) -> DataFrame:
    return M.follower_engagement(M.engagement_from_summary(run.eligible, M.E2), run.accounts)


def connected_engagement_variants(run: ConnectedRun) -> DataFrame:
    totals = M.engagement_from_summary(run.eligible, M.E4)
    profile = run.prev_series.select("acnt_id", "media_cnt", "follower_cnt")
    return M.follower_engagement_variants(totals, profile)



def score_history(scores: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Per (job, account, metric) and published run: the score, the previous run's score and the change.

    ``scores`` is the score table (or any runs of it). The window runs over
    one account's runs of one metric, whose number the publishing schedule
    bounds, never over accounts.
    """
    pairs = ", ".join(f"'{m}', {m}" for m in metrics)
    long = scores.selectExpr("job", "as_of", "acnt_id", f"stack({len(metrics)}, {pairs}) as (metric, score)")
    w = Window.partitionBy("job", "acnt_id", "metric").orderBy("as_of")
    return (long.withColumn("previous_score", F.lag("score").over(w))
            .withColumn("change", F.col("score") - F.col("previous_score")))
