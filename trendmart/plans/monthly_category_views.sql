SELECT category_title, year, month, count(*) AS videos, CAST(sum(peak) AS BIGINT) AS views
FROM (SELECT category_title, year, month, video_id, max(views) AS peak FROM cleansed_snapshots GROUP BY ALL)
GROUP BY ALL
