"""Reference SQL (DuckDB) for the queries whose result SQL can state, by query name."""

from __future__ import annotations

import importlib

from creatorlens.plans import public_sql as P


def oracle_queries() -> dict[str, str]:
    out = {
        "prepare_public": P.PREPARE_PUBLIC_SQL,
        "activity_score_public": P.ACTIVITY_SCORE_PUBLIC_SQL,
        "activity_calendar_days": P.ACTIVITY_CALENDAR_DAYS_SQL,
        "follower_growth": P.FOLLOWER_GROWTH_SQL,
        "follower_growth_log": P.FOLLOWER_GROWTH_LOG_SQL,
        "follower_retention": P.FOLLOWER_RETENTION_SQL,
        "post_efficiency": P.POST_EFFICIENCY_SQL,
        "public_scorecard": P.PUBLIC_SCORECARD_SQL,
        "account_totals": P.ACCOUNT_TOTALS_SQL,
        "follower_engagement": P.FOLLOWER_ENGAGEMENT_SQL,
        "exclude_hidden_likes": P.EXCLUDE_HIDDEN_LIKES_SQL,
        "account_median_likes": P.ACCOUNT_MEDIAN_LIKES_SQL,
        "impute_group_median": P.IMPUTE_GROUP_MEDIAN_SQL,
        "hidden_likes_report": P.HIDDEN_LIKES_REPORT_SQL,
        "tier_distribution": P.TIER_DISTRIBUTION_SQL,
        "score_public": P.SCORE_PUBLIC_SQL,
        "peer_group_summary": P.PEER_GROUP_SUMMARY_SQL,
        "scale_by_tier": P.SCALE_BY_TIER_SQL,
        "scale_by_interest": P.SCALE_BY_INTEREST_SQL,
        "post_fact_table": P.POST_FACT_TABLE_SQL,
    }
    for module in _extra_modules():
        out.update(module.ORACLE_SQL)
    # The CSV export holds exactly the public scores; the published table stacks both jobs' scores.
    out["export_scores_csv"] = out["score_public"]
    conn = importlib.import_module("creatorlens.plans.connected_sql").ORACLE_SQL["score_connected"]
    out["publish_scores"] = (
        "SELECT 'public' AS job, DATE '2025-01-02' AS as_of, acnt_id, acnt_nm, influencer_scale_type, "
        "main_interest_category, main_category, top_3_category, activity_score, follow_growth_rate, "
        "follower_retention_rate, avg_post_efficiency, CAST(NULL AS DOUBLE) AS avg_post_popularity, "
        "CAST(NULL AS DOUBLE) AS ad_efficiency, member_uid, user_id, is_connected FROM (" + out["score_public"] + ") "
        "UNION ALL SELECT 'connected', DATE '2025-01-08', acnt_id, acnt_nm, influencer_scale_type, "
        "main_interest_category, main_category, top_3_category, activity_score, follow_growth_rate, "
        "follower_retention_rate, avg_post_efficiency, avg_post_popularity, ad_efficiency, member_uid, user_id, "
        "is_connected FROM (" + conn + ")")
    return out


def _extra_modules():
    mods = []
    for name in ("creatorlens.plans.connected_sql", "creatorlens.operators.members_sql", "creatorlens.operators.creators_sql",
                 "creatorlens.plans.rescoring_sql", "creatorlens.plans.explain_sql",
                 "creatorlens.plans.reports_sql"):
        try:
            mods.append(importlib.import_module(name))
        except ModuleNotFoundError:
            continue
    return mods
