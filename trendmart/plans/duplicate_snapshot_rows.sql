SELECT video_id, region, trending_date, count(*) AS copies, count(DISTINCT ingested_at) AS loads,
       count(DISTINCT (title, channel_title, category_id, publish_time, tags, views, likes, dislikes, comment_count,
                       thumbnail_link, comments_disabled, ratings_disabled, video_error_or_removed, description)) = 1 AS identical
FROM trending_rows
WHERE video_id IS NOT NULL AND region IS NOT NULL AND trending_date IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
