SELECT video_id, region, raw_trending_date AS trending_date, category_id, source_file, ingested_at,
  CASE WHEN video_id IS NULL OR title IS NULL OR channel_title IS NULL OR views IS NULL OR likes IS NULL
            OR dislikes IS NULL OR comment_count IS NULL THEN 'missing_field'
       WHEN publish_date IS NULL THEN 'bad_publish_time'
       WHEN trending_day IS NULL THEN 'bad_trending_date'
       ELSE 'unknown_category' END AS reason
FROM parsed_snapshots p
WHERE video_id IS NULL OR title IS NULL OR channel_title IS NULL OR views IS NULL OR likes IS NULL
   OR dislikes IS NULL OR comment_count IS NULL OR publish_date IS NULL OR trending_day IS NULL
   OR category_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM category_items c WHERE c.region = p.region AND c.category_id = p.category_id
                  AND c.category_title IS NOT NULL)
