-- Runs of equal titles over each video's listed days, as dated periods.
WITH days AS (
  SELECT video_id, region, trending_date, min(title) AS title FROM cleansed_snapshots GROUP BY ALL
),
changes AS (
  SELECT *, lag(title) OVER (PARTITION BY video_id, region ORDER BY trending_date) AS before FROM days
)
SELECT video_id, region, title, trending_date AS valid_from,
       CAST(lead(trending_date) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       lead(trending_date) OVER w IS NULL AS is_current
FROM changes WHERE before IS DISTINCT FROM title
WINDOW w AS (PARTITION BY video_id, region ORDER BY trending_date)
