SELECT 'video_dim' AS table_name, count(*) AS row_count FROM video_dim
UNION ALL SELECT 'channel_dim', count(*) FROM channel_dim
UNION ALL SELECT 'category_dim', count(*) FROM category_dim
UNION ALL SELECT 'region_dim', count(*) FROM region_dim
UNION ALL SELECT 'date_dim', count(*) FROM date_dim
UNION ALL SELECT 'video_fact', count(*) FROM video_fact
