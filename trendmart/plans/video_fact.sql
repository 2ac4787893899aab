SELECT v.video_key, c.category_key, ch.channel_key,
       CAST(year(f.publish_time) * 10000 + month(f.publish_time) * 100 + day(f.publish_time) AS INTEGER) AS publish_time_key,
       r.region_key, f.views, f.likes, f.dislikes, f.comment_count, f.start_trending_date, f.end_trending_date
FROM natural_fact f
JOIN video_dim v ON v.video_id = f.video_id AND v.video_title = f.video_title
JOIN category_dim c ON c.category_title = f.category_title
JOIN channel_dim ch ON ch.channel_title = f.channel_title
JOIN region_dim r ON r.region = f.region
