SELECT CAST(row_number() OVER (ORDER BY dislikes DESC, video_id) AS INTEGER) AS rank, video_id, dislikes
FROM (SELECT video_id, max(dislikes) AS dislikes FROM cleansed_snapshots GROUP BY ALL)
ORDER BY dislikes DESC, video_id LIMIT 10
