SELECT CAST(row_number() OVER (ORDER BY views DESC, video_id) AS INTEGER) AS rank, video_id, views
FROM (SELECT video_id, max(views) AS views FROM cleansed_snapshots GROUP BY ALL)
ORDER BY views DESC, video_id LIMIT 10
