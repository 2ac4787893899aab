SELECT CAST(row_number() OVER (ORDER BY likes DESC, video_id) AS INTEGER) AS rank, video_id, likes
FROM (SELECT video_id, max(likes) AS likes FROM cleansed_snapshots GROUP BY ALL)
ORDER BY likes DESC, video_id LIMIT 10
