WITH sums AS (
  SELECT region, category_title, CAST(sum(peak) AS BIGINT) AS views
  FROM (SELECT region, category_title, video_id, max(views) AS peak FROM cleansed_snapshots GROUP BY ALL) GROUP BY ALL),
ranked AS (
  SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY views DESC, category_title) AS INTEGER) AS rank, category_title, views
  FROM sums)
SELECT * FROM ranked WHERE rank <= 3
