WITH sums AS (
  SELECT channel_title, CAST(sum(peak) AS BIGINT) AS views
  FROM (SELECT channel_title, video_id, max(views) AS peak FROM cleansed_snapshots GROUP BY ALL) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY views DESC, channel_title) AS INTEGER) AS rank, channel_title, views
FROM sums ORDER BY views DESC, channel_title LIMIT 10
