WITH sums AS (
  SELECT category_title, CAST(sum(peak) AS BIGINT) AS likes
  FROM (SELECT category_title, video_id, max(likes) AS peak FROM cleansed_snapshots GROUP BY ALL) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY likes DESC, category_title) AS INTEGER) AS rank, category_title, likes
FROM sums ORDER BY likes DESC, category_title LIMIT 10
