"""DuckDB SQL stating what the explanations of score changes and the account analysis return."""

from creatorlens.plans.public_sql import PUBLIC_BASE_CTES, PUBLIC_ENRICH_CTES, scaled

_METRICS = ("activity_score", "follow_growth_rate", "follower_retention_rate", "avg_post_efficiency")
_FIRST = "WITH " + PUBLIC_BASE_CTES + "," + PUBLIC_ENRICH_CTES + "SELECT *, " + ", ".join(
    scaled(m).rsplit(" AS ", 1)[0] + f" AS s_{m}" for m in _METRICS) + ", " + ", ".join(
    f"{f}({m}) OVER (PARTITION BY main_category, influencer_scale_type) AS {f}_{m}" for m in _METRICS for f in ("min", "max")
) + " FROM enriched"
_SECOND = _FIRST.replace("year = 2025 AND week = 1", "year = 2025 AND week = 2").replace(
    "year = 2024 AND week = 52", "year = 2025 AND week = 1")

ORACLE_SQL = {
    "explain_score_changes": f"WITH a AS ({_FIRST}), b AS ({_SECOND}) " + " UNION ALL ".join(f"""
SELECT acnt_id, '{m}' AS metric, a.{m} AS raw_prev, b.{m} AS raw_cur, a.s_{m} AS score_prev, b.s_{m} AS score_cur,
  round(still - a.s_{m}, 6) AS own_change, round(b.s_{m} - still, 6) AS peer_change
FROM a JOIN b USING (acnt_id), LATERAL (SELECT CASE WHEN a.max_{m} = a.min_{m} THEN 3.0
  ELSE 1 + 4 * (b.{m} - a.min_{m}) / (a.max_{m} - a.min_{m}) END AS still)""" for m in _METRICS),
    "account_analysis": """
WITH p AS (
  SELECT acnt_id, media_id, min(reg_dt) AS posted, max(like_cnt) + max(cmnt_cnt) + max(share_cnt) + max(save_cnt) AS e
  FROM post_insights GROUP BY ALL),
hours AS (SELECT acnt_id, hour(posted) AS h, avg(e) AS m FROM p WHERE e IS NOT NULL AND posted IS NOT NULL GROUP BY ALL),
tags AS (
  SELECT acnt_id, lower(tag) AS tag, count(DISTINCT media_id) AS n FROM (
    SELECT acnt_id, media_id, unnest(regexp_extract_all(media_cn, '#([\\p{L}\\p{Nd}_]+)', 1)) AS tag FROM post_insights) GROUP BY 1, 2),
s AS (SELECT acnt_id, base_ymd, follower_cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY acnt_id, base_ymd ORDER BY reg_date DESC, follower_cnt DESC NULLS LAST,
      media_cnt DESC NULLS LAST, follow_cnt DESC NULLS LAST) AS rn FROM profile_series) WHERE rn = 1 AND follower_cnt IS NOT NULL),
f AS (SELECT acnt_id, arg_max(follower_cnt, base_ymd) AS last, arg_min(follower_cnt, base_ymd) AS first FROM s GROUP BY 1)
SELECT acnt_id, any_value(last) AS follower_cnt, any_value(last - first) AS follower_change, count(*) AS posts,
  avg(e) AS avg_engagement,
  (SELECT CAST(h AS INTEGER) FROM hours WHERE hours.acnt_id = p.acnt_id ORDER BY m DESC, h LIMIT 1) AS best_hour,
  coalesce(list(media_id ORDER BY e DESC, media_id) FILTER (e IS NOT NULL), [])[:10] AS top_posts,
  coalesce((SELECT list(tag ORDER BY n DESC, tag) FROM tags WHERE tags.acnt_id = p.acnt_id), [])[:10] AS top_hashtags
FROM p LEFT JOIN f USING (acnt_id) GROUP BY acnt_id""",
}
