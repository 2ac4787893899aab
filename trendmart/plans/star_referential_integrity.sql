SELECT 'video_dim' AS table_name,
       (SELECT count(*) FROM video_fact f WHERE f.video_key NOT IN (SELECT video_key FROM video_dim)) AS orphan_fact_rows,
       (SELECT count(*) FROM video_dim d WHERE d.video_key NOT IN (SELECT video_key FROM video_fact)) AS unused_members
UNION ALL SELECT 'category_dim',
       (SELECT count(*) FROM video_fact f WHERE f.category_key NOT IN (SELECT category_key FROM category_dim)),
       (SELECT count(*) FROM category_dim d WHERE d.category_key NOT IN (SELECT category_key FROM video_fact))
UNION ALL SELECT 'channel_dim',
       (SELECT count(*) FROM video_fact f WHERE f.channel_key NOT IN (SELECT channel_key FROM channel_dim)),
       (SELECT count(*) FROM channel_dim d WHERE d.channel_key NOT IN (SELECT channel_key FROM video_fact))
UNION ALL SELECT 'region_dim',
       (SELECT count(*) FROM video_fact f WHERE f.region_key NOT IN (SELECT region_key FROM region_dim)),
       (SELECT count(*) FROM region_dim d WHERE d.region_key NOT IN (SELECT region_key FROM video_fact))
UNION ALL SELECT 'date_dim',
       (SELECT count(*) FROM video_fact f WHERE f.publish_time_key NOT IN (SELECT publish_time_key FROM date_dim)),
       (SELECT count(*) FROM date_dim d WHERE d.publish_time_key NOT IN (SELECT publish_time_key FROM video_fact))
