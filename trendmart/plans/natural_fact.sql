-- The fact in natural keys, with every title of a video id carrying the id's whole history.
SELECT s.video_id, t.title AS video_title, s.category_title, s.channel_title, s.publish_time, s.region,
       max(s.views) AS views, max(s.likes) AS likes, max(s.dislikes) AS dislikes, max(s.comment_count) AS comment_count,
       min(s.trending_date) AS start_trending_date, max(s.trending_date) AS end_trending_date
FROM cleansed_snapshots s JOIN (SELECT DISTINCT video_id, title FROM cleansed_snapshots) t ON s.video_id = t.video_id
GROUP BY ALL
