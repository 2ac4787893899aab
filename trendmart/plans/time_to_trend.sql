SELECT video_id, region, min(publish_time) AS publish_date, min(trending_date) AS first_trending_date,
       CAST(min(trending_date) - min(publish_time) AS INTEGER) AS days_to_trend
FROM cleansed_snapshots GROUP BY ALL
