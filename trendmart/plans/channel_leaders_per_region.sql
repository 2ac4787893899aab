WITH sums AS (
  SELECT region, channel_title, CAST(sum(peak) AS BIGINT) AS views
  FROM (SELECT region, channel_title, video_id, max(views) AS peak FROM cleansed_snapshots GROUP BY ALL) GROUP BY ALL),
ranked AS (
  SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY views DESC, channel_title) AS INTEGER) AS rank, channel_title, views
  FROM sums)
SELECT * FROM ranked WHERE rank <= 5
