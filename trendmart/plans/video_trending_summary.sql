SELECT video_id, region, min(trending_date) AS first_day, max(trending_date) AS last_day,
       count(DISTINCT trending_date) AS days_listed,
       CAST((max(trending_date) - min(trending_date)) + 1 - count(DISTINCT trending_date) AS BIGINT) AS missing_days,
       count(DISTINCT title) AS titles, max(views) AS peak_views
FROM cleansed_snapshots GROUP BY ALL
