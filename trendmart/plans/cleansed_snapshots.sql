-- Cleansed snapshot rows: category title from the row's own region, then no NULL in any column.
-- ingested_at and tags ride along for jobs that split the feed by load time or compare tags.
SELECT p.video_id, p.title, p.channel_title, c.category_title,
       p.publish_date AS publish_time, p.trending_day AS trending_date,
       p.views, p.likes, p.dislikes, p.comment_count, p.region,
       CAST(year(p.publish_date) AS INTEGER) AS year, CAST(month(p.publish_date) AS INTEGER) AS month,
       p.ingested_at, p.tags
FROM parsed_snapshots p
JOIN category_items c ON p.region = c.region AND p.category_id = c.category_id
WHERE c.category_title IS NOT NULL AND p.video_id IS NOT NULL AND p.title IS NOT NULL
  AND p.channel_title IS NOT NULL AND p.publish_date IS NOT NULL AND p.trending_day IS NOT NULL
  AND p.views IS NOT NULL AND p.likes IS NOT NULL AND p.dislikes IS NOT NULL AND p.comment_count IS NOT NULL
