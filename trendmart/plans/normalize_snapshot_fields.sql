SELECT video_id, region, ingested_at, raw_trending_date, raw_publish_time, title,
       publish_date, trending_day,
       CAST(year(publish_date) AS INTEGER) AS year, CAST(month(publish_date) AS INTEGER) AS month,
       CAST(year(publish_date) * 10000 + month(publish_date) * 100 + day(publish_date) AS INTEGER) AS publish_time_key
FROM parsed_snapshots
