WITH sums AS (
  SELECT publish_time, CAST(sum(peak) AS BIGINT) AS views
  FROM (SELECT publish_time, video_id, max(views) AS peak FROM cleansed_snapshots GROUP BY ALL) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY views DESC, publish_time) AS INTEGER) AS rank, publish_time, views
FROM sums ORDER BY views DESC, publish_time LIMIT 10
