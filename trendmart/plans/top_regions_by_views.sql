WITH sums AS (
  SELECT region, CAST(sum(peak) AS BIGINT) AS views
  FROM (SELECT region, video_id, max(views) AS peak FROM cleansed_snapshots GROUP BY ALL) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY views DESC, region) AS INTEGER) AS rank, region, views
FROM sums ORDER BY views DESC, region LIMIT 10
