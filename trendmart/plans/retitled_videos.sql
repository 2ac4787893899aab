WITH t AS (
  SELECT video_id, count(DISTINCT title) AS title_count, arg_min(title, (trending_date, title)) AS first_title
  FROM cleansed_snapshots GROUP BY ALL HAVING count(DISTINCT title) >= 2)
SELECT t.video_id, t.title_count, t.first_title,
       (SELECT count(*) FROM natural_fact f WHERE f.video_id = t.video_id) AS fact_rows
FROM t
