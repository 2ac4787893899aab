SELECT v.video_key, c.category_key, ch.channel_key,
       CAST(year(s.publish_time) * 10000 + month(s.publish_time) * 100 + day(s.publish_time) AS INTEGER) AS publish_time_key,
       r.region_key, max(s.views) AS views, max(s.likes) AS likes, max(s.dislikes) AS dislikes,
       max(s.comment_count) AS comment_count, min(s.trending_date) AS start_trending_date, max(s.trending_date) AS end_trending_date
FROM cleansed_snapshots s
JOIN video_dim v ON v.video_id = s.video_id AND v.video_title = s.title
JOIN category_dim c ON c.category_title = s.category_title
JOIN channel_dim ch ON ch.channel_title = s.channel_title
JOIN region_dim r ON r.region = s.region
GROUP BY ALL
