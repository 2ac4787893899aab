SELECT region, trending_date, count(DISTINCT video_id) AS videos, count(*) AS rows,
       count(DISTINCT video_id) > 200 AS over_limit
FROM cleansed_snapshots GROUP BY ALL
