"""DuckDB SQL stating what the public job's queries return (run date 2 January 2025).

The feeds are registered as views under their table names. Each constant is a
complete statement; the shared steps are spelled out once as CTE text.
Post gaps are computed pairwise with ``lag`` here, independently of the
per-day decomposition the Spark job uses.
"""

TIER_SQL = """CASE WHEN {f} IS NULL THEN NULL WHEN {f} < 1000 THEN 'nano' WHEN {f} <= 10000 THEN 'micro'
  WHEN {f} <= 100000 THEN 'mid' WHEN {f} <= 500000 THEN 'macro' ELSE 'mega' END"""

WIDE_TIER_SQL = """CASE WHEN {f} IS NULL THEN NULL WHEN {f} < 10000 THEN 'nano' WHEN {f} <= 50000 THEN 'micro'
  WHEN {f} <= 500000 THEN 'mid' WHEN {f} <= 1000000 THEN 'macro' ELSE 'mega' END"""

PUBLIC_BASE_CTES = """
prev_prof AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY base_ymd DESC, follower_cnt DESC NULLS LAST,
      media_cnt DESC, follow_cnt DESC, acnt_nm DESC, acnt_conn_yn DESC) AS rn
    FROM profiles WHERE year = 2024 AND week = 52) WHERE rn = 1),
cohort AS (
  SELECT acnt_id, acnt_nm, follower_cnt, media_cnt, """ + TIER_SQL.format(f="follower_cnt") + """ AS influencer_scale_type
  FROM prev_prof WHERE acnt_conn_yn = 'N' AND media_cnt <> 0),
cur_counts AS (
  SELECT CAST(media_id AS VARCHAR) AS media_id, like_cnt, cmnt_cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY base_ymd DESC, like_cnt DESC NULLS LAST,
      cmnt_cnt DESC NULLS LAST) AS rn
    FROM post_counts WHERE year = 2025 AND week = 1) WHERE rn = 1),
cur_posts AS (
  SELECT acnt_id, media_id, media_cn, min(reg_dt) AS reg_dt FROM posts
  WHERE year = 2025 AND week = 1 AND acnt_id IN (SELECT acnt_id FROM cohort)
  GROUP BY acnt_id, media_id, media_cn),
raw_rows AS (
  SELECT p.acnt_id, p.media_id, p.media_cn, p.reg_dt, c.like_cnt, c.cmnt_cnt
  FROM cur_posts p LEFT JOIN cur_counts c ON p.media_id = c.media_id),
means AS (
  SELECT acnt_id, avg(like_cnt) AS m_like, avg(cmnt_cnt) AS m_cmnt FROM raw_rows
  GROUP BY acnt_id HAVING avg(like_cnt) > 1),
prepared AS (
  SELECT r.acnt_id, r.media_id, r.media_cn, r.reg_dt,
    coalesce(r.like_cnt, CAST(ceil(m.m_like) AS BIGINT)) AS like_cnt,
    coalesce(r.cmnt_cnt, CAST(ceil(m.m_cmnt) AS BIGINT)) AS cmnt_cnt,
    c.follower_cnt, c.influencer_scale_type
  FROM raw_rows r JOIN means m ON r.acnt_id = m.acnt_id JOIN cohort c ON r.acnt_id = c.acnt_id),
accounts AS (SELECT * FROM cohort WHERE acnt_id IN (SELECT acnt_id FROM prepared)),
gaps AS (
  SELECT acnt_id, reg_dt, lag(reg_dt) OVER (PARTITION BY acnt_id ORDER BY reg_dt) AS prev_dt
  FROM prepared WHERE reg_dt IS NOT NULL),
activity AS (
  SELECT acnt_id, CASE WHEN g = 0 THEN 0.1 ELSE g END AS avg_upload_interval,
    100.0 / CASE WHEN g = 0 THEN 0.1 ELSE g END AS activity_score
  FROM (SELECT acnt_id, avg(floor((epoch_us(reg_dt) - epoch_us(prev_dt)) / 86400000000.0)) AS g
        FROM gaps WHERE prev_dt IS NOT NULL GROUP BY acnt_id)),
ser_prev AS (
  SELECT acnt_id, follower_cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY base_ymd DESC, reg_date DESC,
      follower_cnt DESC NULLS LAST) AS rn
    FROM profile_series WHERE year = 2024 AND week = 52) WHERE rn = 1),
ser_cur AS (
  SELECT acnt_id, follower_cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY base_ymd DESC, reg_date DESC,
      follower_cnt DESC NULLS LAST) AS rn
    FROM profile_series WHERE year = 2025 AND week = 1) WHERE rn = 1),
pair AS (
  SELECT a.acnt_id, a.follower_cnt AS fol_prev, b.follower_cnt AS fol_cur
  FROM ser_prev a JOIN ser_cur b ON a.acnt_id = b.acnt_id
  WHERE a.acnt_id IN (SELECT acnt_id FROM accounts)),
growth AS (
  SELECT acnt_id, fol_prev, fol_cur, (fol_cur - fol_prev) / nullif(fol_prev, 0) * 100 AS follow_growth_rate
  FROM pair),
retention AS (
  SELECT acnt_id, follower_change, new_follower, unfollowed,
    round_even((fol_prev - unfollowed) / nullif(fol_prev, 0) * 100 * 100, 0) / 100 AS follower_retention_rate
  FROM (SELECT acnt_id, fol_prev, fol_cur - fol_prev AS follower_change,
          CASE WHEN fol_cur - fol_prev > 0 THEN fol_cur - fol_prev WHEN fol_cur - fol_prev IS NOT NULL THEN 0 END AS new_follower,
          CASE WHEN fol_cur - fol_prev < 0 THEN fol_prev - fol_cur WHEN fol_cur - fol_prev IS NOT NULL THEN 0 END AS unfollowed
        FROM pair)),
efficiency AS (
  SELECT acnt_id, avg((like_cnt + cmnt_cnt) / nullif(follower_cnt, 0) * 100) AS avg_post_efficiency
  FROM prepared GROUP BY acnt_id HAVING avg((like_cnt + cmnt_cnt) / nullif(follower_cnt, 0) * 100) IS NOT NULL),
scorecard AS (
  SELECT a.acnt_id, a.acnt_nm, a.influencer_scale_type, t.activity_score, g.follow_growth_rate,
    r.follower_retention_rate, e.avg_post_efficiency
  FROM accounts a JOIN activity t ON a.acnt_id = t.acnt_id JOIN growth g ON a.acnt_id = g.acnt_id
  JOIN retention r ON a.acnt_id = r.acnt_id JOIN efficiency e ON a.acnt_id = e.acnt_id
  WHERE t.activity_score IS NOT NULL AND g.follow_growth_rate IS NOT NULL
    AND r.follower_retention_rate IS NOT NULL AND e.avg_post_efficiency IS NOT NULL)
"""

# Member, interest and label steps of the public job.
PUBLIC_ENRICH_CTES = """
handles AS (
  SELECT uid, user_id, add1,
    CASE WHEN add1 IS NULL THEN NULL
      WHEN strpos(add1, 'instagram.com/') > 0
        AND split_part(substr(add1, strpos(add1, 'instagram.com/') + 14), '/', 1) <> ''
        THEN split_part(substr(add1, strpos(add1, 'instagram.com/') + 14), '/', 1)
      ELSE regexp_replace(add1, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') END AS handle
  FROM members),
seller_interest AS (SELECT user_id, min(interestcategory) AS ic FROM sellers GROUP BY user_id),
member_interest AS (
  SELECT m.uid, m.user_id,
    split_part(
      replace(replace(replace(replace(replace(replace(replace(replace(replace(
        CASE WHEN s.ic IS NULL OR regexp_matches(s.ic, '^[\\s\\p{Z}]*$') THEN '뷰티' ELSE s.ic END,
        'BABY/KIDS', '베이비/키즈'), 'BEAUTY', '뷰티'), 'FASHION', '패션'), 'FOOD', '푸드'), 'HEALTHY', '헬시'),
        'HOME/LIVING', '홈/리빙'), 'SERVICE', '서비스'), 'SPORT', '스포츠'), 'TEST 카테고리.. TEST', '뷰티'),
      '@', 1) AS main_interest_category
  FROM members m LEFT JOIN seller_interest s ON m.user_id = s.user_id
  WHERE (m.ig_user_id IS NOT NULL AND m.ig_user_id <> '') OR (m.add1 IS NOT NULL AND m.add1 <> '')),
public_interest AS (
  SELECT h.handle AS acnt_nm, arg_min(i.main_interest_category, h.uid) AS main_interest_category
  FROM handles h JOIN members m ON h.uid = m.uid JOIN member_interest i ON h.uid = i.uid
  WHERE (m.ig_user_id IS NULL OR m.ig_user_id = '') AND h.handle IS NOT NULL
  GROUP BY h.handle),
labels_one AS (
  SELECT acnt_id, main_category, top_3_category FROM (
    SELECT CAST(acnt_id AS VARCHAR) AS acnt_id, main_category, top_3_category, row_number() OVER (
      PARTITION BY acnt_id ORDER BY main_category ASC NULLS LAST, top_3_category ASC NULLS LAST,
      acnt_nm ASC, is_connected ASC) AS rn
    FROM category_labels) WHERE rn = 1),
connected_ids AS (SELECT DISTINCT ig_user_id AS acnt_id FROM members WHERE ig_user_id IS NOT NULL AND ig_user_id <> ''),
enriched AS (
  SELECT s.*, pi.main_interest_category, l.main_category, l.top_3_category
  FROM scorecard s JOIN public_interest pi ON s.acnt_nm = pi.acnt_nm
  JOIN labels_one l ON s.acnt_id = l.acnt_id
  WHERE l.main_category IS NOT NULL AND s.acnt_id NOT IN (SELECT acnt_id FROM connected_ids)),
lookup AS (
  SELECT add1 AS acnt_nm, min(uid) AS member_uid FROM members WHERE add1 IS NOT NULL GROUP BY add1),
member_pick AS (
  SELECT l.acnt_nm, m.uid AS member_uid, m.user_id, m.add1_connected AS is_connected
  FROM lookup l JOIN members m ON m.uid = l.member_uid)
"""


def scaled(metric: str, by: str = "main_category, influencer_scale_type", constant: str = "3.0") -> str:
    """SQL for scaling one metric 1..5 within ``by``; ``constant`` when the group's max equals its min."""
    mn = f"min({metric}) OVER (PARTITION BY {by})"
    mx = f"max({metric}) OVER (PARTITION BY {by})"
    return f"CASE WHEN {mx} = {mn} THEN {constant} ELSE 1 + 4 * ({metric} - {mn}) / ({mx} - {mn}) END AS {metric}"


PUBLIC_METRICS_SQL = ("activity_score", "follow_growth_rate", "follower_retention_rate", "avg_post_efficiency")

PREPARE_PUBLIC_SQL = "WITH " + PUBLIC_BASE_CTES + "SELECT * FROM prepared"

ACTIVITY_SCORE_PUBLIC_SQL = "WITH " + PUBLIC_BASE_CTES + """
SELECT acnt_id, avg_upload_interval, activity_score FROM activity WHERE acnt_id IN (SELECT acnt_id FROM prepared)"""

FOLLOWER_GROWTH_SQL = "WITH " + PUBLIC_BASE_CTES + "SELECT * FROM growth"

FOLLOWER_RETENTION_SQL = "WITH " + PUBLIC_BASE_CTES + "SELECT * FROM retention"

FOLLOWER_GROWTH_LOG_SQL = "WITH " + PUBLIC_BASE_CTES + """
SELECT acnt_id, CASE WHEN fol_prev <> 0 THEN (ln(1 + fol_cur) - ln(1 + fol_prev)) / ln(1 + fol_prev) * 100 END
  AS log_growth_rate FROM pair"""

POST_EFFICIENCY_SQL = "WITH " + PUBLIC_BASE_CTES + "SELECT * FROM efficiency"

PUBLIC_SCORECARD_SQL = "WITH " + PUBLIC_BASE_CTES + "SELECT * FROM scorecard"

ACTIVITY_CALENDAR_DAYS_SQL = "WITH " + PUBLIC_BASE_CTES + """,
cal AS (SELECT acnt_id, CAST(reg_dt AS DATE) - CAST(prev_dt AS DATE) AS d FROM gaps WHERE prev_dt IS NOT NULL)
SELECT acnt_id, avg(d) AS avg_calendar_interval, 100.0 / nullif(avg(d), 0) AS activity_score_calendar
FROM cal GROUP BY acnt_id"""

ACCOUNT_TOTALS_SQL = "WITH " + PUBLIC_BASE_CTES + """
SELECT a.acnt_id, a.acnt_nm, a.follower_cnt, a.media_cnt, count(*) AS post_rows,
  CAST(coalesce(sum(p.like_cnt), 0) AS BIGINT) AS like_sum, CAST(coalesce(sum(p.cmnt_cnt), 0) AS BIGINT) AS cmnt_sum
FROM accounts a JOIN prepared p ON a.acnt_id = p.acnt_id
GROUP BY a.acnt_id, a.acnt_nm, a.follower_cnt, a.media_cnt"""

FOLLOWER_ENGAGEMENT_SQL = "WITH " + PUBLIC_BASE_CTES + """
SELECT a.acnt_id,
  (coalesce(sum(p.like_cnt), 0) + coalesce(sum(p.cmnt_cnt), 0)) / 25.0 * a.media_cnt / nullif(a.follower_cnt, 0) * 100
    AS follower_total_engagement
FROM accounts a JOIN prepared p ON a.acnt_id = p.acnt_id
GROUP BY a.acnt_id, a.media_cnt, a.follower_cnt"""

EXCLUDE_HIDDEN_LIKES_SQL = "WITH " + PUBLIC_BASE_CTES + """
SELECT acnt_id, count(*) AS post_rows, avg(like_cnt) AS avg_like_cnt FROM raw_rows
GROUP BY acnt_id HAVING count(*) FILTER (WHERE like_cnt IS NULL) = 0 AND avg(like_cnt) > 1"""

ACCOUNT_MEDIAN_LIKES_SQL = "WITH " + PUBLIC_BASE_CTES + """
SELECT acnt_id, count(like_cnt) AS visible_posts, median(like_cnt) AS median_like_cnt FROM raw_rows GROUP BY acnt_id"""

IMPUTE_GROUP_MEDIAN_SQL = "WITH " + PUBLIC_BASE_CTES + """
SELECT r.acnt_id, r.media_id, r.media_cn, coalesce(CAST(r.like_cnt AS DOUBLE), m.med, 0.0) AS like_cnt
FROM raw_rows r JOIN (SELECT acnt_id, median(like_cnt) AS med FROM raw_rows GROUP BY acnt_id) m
  ON r.acnt_id = m.acnt_id"""

HIDDEN_LIKES_REPORT_SQL = "WITH " + PUBLIC_BASE_CTES + """,
per_account AS (
  SELECT r.acnt_id, c.influencer_scale_type, count(*) AS posts, count(*) FILTER (WHERE r.like_cnt IS NULL) AS hidden
  FROM raw_rows r JOIN cohort c ON r.acnt_id = c.acnt_id GROUP BY r.acnt_id, c.influencer_scale_type)
SELECT influencer_scale_type, count(*) AS accounts, count(*) FILTER (WHERE hidden = posts) AS accounts_all_hidden,
  sum(posts) AS posts, sum(hidden) AS posts_hidden, sum(hidden) / sum(posts) AS hidden_share
FROM per_account GROUP BY influencer_scale_type"""

TIER_DISTRIBUTION_SQL = "WITH " + PUBLIC_BASE_CTES + """,
acc AS (SELECT s.acnt_id, a.follower_cnt FROM scorecard s JOIN accounts a ON s.acnt_id = a.acnt_id)
SELECT 'default' AS scheme, """ + TIER_SQL.format(f="follower_cnt") + """ AS tier, count(DISTINCT acnt_id) AS accounts
FROM acc GROUP BY 2
UNION ALL
SELECT 'wide' AS scheme, """ + WIDE_TIER_SQL.format(f="follower_cnt") + """ AS tier, count(DISTINCT acnt_id) AS accounts
FROM acc GROUP BY 2"""

SCORE_PUBLIC_SQL = "WITH " + PUBLIC_BASE_CTES + "," + PUBLIC_ENRICH_CTES + """,
scaled AS (
  SELECT acnt_id, acnt_nm, influencer_scale_type, main_interest_category, main_category, top_3_category,
    """ + ",\n    ".join(scaled(m) for m in PUBLIC_METRICS_SQL) + """
  FROM enriched)
SELECT s.acnt_id, s.acnt_nm, s.influencer_scale_type, s.main_interest_category, s.main_category, s.top_3_category,
  s.activity_score, s.follow_growth_rate, s.follower_retention_rate, s.avg_post_efficiency,
  coalesce(mp.member_uid, 0) AS member_uid,
  CASE WHEN mp.acnt_nm IS NULL THEN 'None' ELSE mp.user_id END AS user_id,
  CASE WHEN mp.acnt_nm IS NULL THEN 'n' ELSE mp.is_connected END AS is_connected
FROM scaled s LEFT JOIN member_pick mp ON s.acnt_nm = mp.acnt_nm"""

PEER_GROUP_SUMMARY_SQL = "WITH " + PUBLIC_BASE_CTES + "," + PUBLIC_ENRICH_CTES + """
SELECT main_category, influencer_scale_type, count(*) AS accounts,
  min(activity_score) AS min_activity_score, max(activity_score) AS max_activity_score,
  min(follow_growth_rate) AS min_follow_growth_rate, max(follow_growth_rate) AS max_follow_growth_rate,
  min(follower_retention_rate) AS min_follower_retention_rate, max(follower_retention_rate) AS max_follower_retention_rate,
  min(avg_post_efficiency) AS min_avg_post_efficiency, max(avg_post_efficiency) AS max_avg_post_efficiency
FROM enriched GROUP BY main_category, influencer_scale_type"""

SCALE_BY_TIER_SQL = "WITH " + PUBLIC_BASE_CTES + """
SELECT acnt_id, influencer_scale_type, """ + ",\n  ".join(
    scaled(m, "influencer_scale_type", "1.0") for m in PUBLIC_METRICS_SQL) + """
FROM scorecard"""

SCALE_BY_INTEREST_SQL = "WITH " + PUBLIC_BASE_CTES + "," + PUBLIC_ENRICH_CTES + """
SELECT acnt_id, main_interest_category, influencer_scale_type, """ + ",\n  ".join(
    scaled(m, "main_interest_category, influencer_scale_type") for m in PUBLIC_METRICS_SQL) + """
FROM enriched"""

POST_FACT_TABLE_SQL = "WITH " + PUBLIC_BASE_CTES + """
SELECT p.acnt_id, p.media_id, p.media_cn, p.reg_dt, k.like_cnt, k.cmnt_cnt, c.acnt_nm, c.follower_cnt, c.media_cnt,
  c.influencer_scale_type, s.base_ymd AS series_base_ymd, s.follower_cnt AS series_follower_cnt,
  s.media_cnt AS series_media_cnt
FROM cur_posts p JOIN cur_counts k ON p.media_id = k.media_id JOIN cohort c ON p.acnt_id = c.acnt_id
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY acnt_id ORDER BY base_ymd DESC, reg_date DESC,
        follower_cnt DESC NULLS LAST) AS rn FROM profile_series WHERE year = 2024 AND week = 52) WHERE rn = 1) s
  ON p.acnt_id = s.acnt_id"""
