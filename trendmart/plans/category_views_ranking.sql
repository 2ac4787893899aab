WITH sums AS (
  SELECT category_title, CAST(sum(peak) AS BIGINT) AS views
  FROM (SELECT category_title, video_id, max(views) AS peak FROM cleansed_snapshots GROUP BY ALL) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY views DESC, category_title) AS INTEGER) AS rank, category_title, views FROM sums
