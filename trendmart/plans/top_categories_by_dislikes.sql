WITH sums AS (
  SELECT category_title, CAST(sum(peak) AS BIGINT) AS dislikes
  FROM (SELECT category_title, video_id, max(dislikes) AS peak FROM cleansed_snapshots GROUP BY ALL) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY dislikes DESC, category_title) AS INTEGER) AS rank, category_title, dislikes
FROM sums ORDER BY dislikes DESC, category_title LIMIT 10
