"""DuckDB SQL stating how scores change when late counts arrive: two complete runs are compared."""

from creatorlens.plans.public_sql import SCORE_PUBLIC_SQL

_BEFORE, _REST = SCORE_PUBLIC_SQL.split("cur_counts AS (", 1)
_AFTER = _REST.split("cur_posts AS (", 1)[1]


def _scores(known: str) -> str:
    """The public scores with the counts of those loads for which ``known`` holds."""
    return _BEFORE + f"""cur_counts AS (
  SELECT CAST(media_id AS VARCHAR) AS media_id, like_cnt, cmnt_cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY base_ymd DESC, reg_date DESC, like_cnt DESC NULLS LAST,
      cmnt_cnt DESC NULLS LAST) AS rn
    FROM count_loads WHERE base_ymd BETWEEN DATE '2024-12-30' AND DATE '2025-01-05' AND {known}) WHERE rn = 1),
cur_posts AS (""" + _AFTER


_METRICS = ("activity_score", "follow_growth_rate", "follower_retention_rate", "avg_post_efficiency")

ORACLE_SQL = {"rescore_changed": f"""
WITH a AS ({_scores("reg_date < TIMESTAMP '2025-01-02'")}), b AS ({_scores("true")})
SELECT acnt_id, CASE WHEN a.acnt_nm IS NULL THEN 'added' WHEN b.acnt_nm IS NULL THEN 'removed'
    WHEN {" OR ".join(f"abs(a.{m} - b.{m}) > 1e-9" for m in _METRICS)} THEN 'changed' ELSE 'same' END AS change,
  coalesce(b.main_category, a.main_category) AS main_category,
  coalesce(b.influencer_scale_type, a.influencer_scale_type) AS influencer_scale_type, {", ".join("b." + m for m in _METRICS)}
FROM a FULL JOIN b USING (acnt_id)"""}
