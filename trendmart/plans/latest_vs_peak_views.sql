WITH last AS (SELECT video_id, region, max(trending_date) AS last_day, max(views) AS peak_views
              FROM cleansed_snapshots GROUP BY ALL)
SELECT l.video_id, l.region, l.last_day, max(s.views) AS latest_views, l.peak_views, l.peak_views - max(s.views) AS "drop"
FROM last l JOIN cleansed_snapshots s ON s.video_id = l.video_id AND s.region = l.region AND s.trending_date = l.last_day
GROUP BY l.video_id, l.region, l.last_day, l.peak_views
