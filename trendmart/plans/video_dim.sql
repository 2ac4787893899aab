SELECT CAST(row_number() OVER (ORDER BY video_id, title) AS BIGINT) AS video_key, video_id, title AS video_title
FROM (SELECT DISTINCT video_id, title FROM cleansed_snapshots)
