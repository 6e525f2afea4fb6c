"""DuckDB SQL stating what the member, label and handle queries return."""

from creatorlens.plans.public_sql import PUBLIC_ENRICH_CTES

CLEAN_HANDLE_SQL = """CASE WHEN add1 IS NULL THEN NULL
  WHEN strpos(add1, 'instagram.com/') > 0
    AND split_part(substr(add1, strpos(add1, 'instagram.com/') + 14), '/', 1) <> ''
    THEN split_part(substr(add1, strpos(add1, 'instagram.com/') + 14), '/', 1)
  ELSE regexp_replace(add1, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') END"""

ORACLE_SQL = {
    "resolve_handles": "SELECT uid, add1, " + CLEAN_HANDLE_SQL + " AS handle FROM members",
    "canonicalize_interests": "WITH " + PUBLIC_ENRICH_CTES.split("public_interest AS (")[0].rstrip().rstrip(",") + """
SELECT m.uid, m.user_id,
  replace(replace(replace(replace(replace(replace(replace(replace(replace(
    CASE WHEN s.ic IS NULL OR regexp_matches(s.ic, '^[\\s\\p{Z}]*$') THEN '뷰티' ELSE s.ic END,
    'BABY/KIDS', '베이비/키즈'), 'BEAUTY', '뷰티'), 'FASHION', '패션'), 'FOOD', '푸드'), 'HEALTHY', '헬시'),
    'HOME/LIVING', '홈/리빙'), 'SERVICE', '서비스'), 'SPORT', '스포츠'), 'TEST 카테고리.. TEST', '뷰티') AS interest_category,
  i.main_interest_category
FROM members m LEFT JOIN seller_interest s ON m.user_id = s.user_id JOIN member_interest i ON m.uid = i.uid""",
    "member_lookup": """
WITH names AS (SELECT DISTINCT acnt_nm FROM profiles),
best AS (SELECT add1, min(uid) AS uid FROM members WHERE add1 IS NOT NULL GROUP BY add1)
SELECT n.acnt_nm, CASE WHEN b.uid IS NULL THEN 0 ELSE m.uid END AS member_uid,
  CASE WHEN b.uid IS NULL THEN 'None' ELSE m.user_id END AS user_id,
  CASE WHEN b.uid IS NULL THEN 'n' ELSE m.add1_connected END AS is_connected
FROM names n LEFT JOIN best b ON n.acnt_nm = b.add1 LEFT JOIN members m ON m.uid = b.uid""",
    "member_labels": """
SELECT m.uid, m.user_id, m.ig_user_id, m.add1, l.main_category, l.top_3_category
FROM members m LEFT JOIN category_labels l ON m.ig_user_id = CAST(l.acnt_id AS VARCHAR)
WHERE (m.ig_user_id IS NOT NULL AND m.ig_user_id <> '') OR (m.add1 IS NOT NULL AND m.add1 <> '')""",
    "latest_seller_stats": """
SELECT s.uid AS stat_uid, s.member_uid, s.user_id, m.add1, s.regdate, s.storeid, s.total_visit, s.total_order,
  s.match_total_price
FROM seller_stats s
JOIN (SELECT member_uid, max(regdate) AS top FROM seller_stats GROUP BY member_uid) t
  ON s.member_uid = t.member_uid AND s.regdate = t.top
JOIN members m ON s.member_uid = m.uid
WHERE m.add1 IN (SELECT acnt_nm FROM profiles WHERE acnt_nm IS NOT NULL)""",
    "account_categories": """
SELECT acnt_id, acnt_nm, main_category, top_3_category, is_connected, labels FROM (
  SELECT CAST(acnt_id AS VARCHAR) AS acnt_id, acnt_nm, main_category, top_3_category, is_connected,
    count(*) OVER (PARTITION BY acnt_id) AS labels,
    row_number() OVER (PARTITION BY acnt_id ORDER BY main_category ASC NULLS LAST, top_3_category ASC NULLS LAST,
      acnt_nm ASC, is_connected ASC) AS rn
  FROM category_labels) WHERE rn = 1""",
    "handle_history": """
WITH seen AS (
  SELECT acnt_id, acnt_nm, base_ymd AS day, 'profiles' AS src FROM profiles
  UNION ALL SELECT acnt_id, acnt_nm, CAST(reg_date AS DATE), 'profile_insights' FROM profile_insights
  UNION ALL SELECT acnt_id, acnt_nm, CAST(reg_date AS DATE), 'post_insights' FROM post_insights
  UNION ALL SELECT acnt_id, acnt_nm, CAST(reg_date AS DATE), 'follow_flows' FROM follow_flows
  UNION ALL SELECT CAST(acnt_id AS VARCHAR), acnt_nm, NULL, 'category_labels' FROM category_labels)
SELECT acnt_id, acnt_nm, min(day) AS first_seen, max(day) AS last_seen, CAST(count(DISTINCT src) AS INTEGER) AS sources
FROM seen GROUP BY acnt_id, acnt_nm""",
    "pivot_follow_flows": """
SELECT acnt_id, base_ymd, acnt_nm,
  coalesce(avg(follow_unfollow_cnt) FILTER (WHERE follow_type_nm = 'FOLLOWER'), 0) AS new_follower,
  coalesce(avg(follow_unfollow_cnt) FILTER (WHERE follow_type_nm = 'NON_FOLLOWER'), 0) AS unfollowed
FROM follow_flows WHERE follow_type_nm IS NOT NULL
GROUP BY acnt_id, base_ymd, acnt_nm
HAVING count(follow_unfollow_cnt) > 0""",
}
# The streamed follow-flow pivot ends equal to the batch pivot over the whole table.
ORACLE_SQL["stream_follow_flows_daily"] = ORACLE_SQL["pivot_follow_flows"]
