SELECT region, category_title, CAST(year(trending_date) AS INTEGER) AS trend_year,
       CAST(month(trending_date) AS INTEGER) AS trend_month, count(*) AS videos, CAST(sum(peak) AS BIGINT) AS views
FROM (SELECT region, category_title, trending_date, video_id, max(views) OVER w AS peak,
             row_number() OVER w2 AS rn
      FROM cleansed_snapshots
      WINDOW w AS (PARTITION BY region, category_title, year(trending_date), month(trending_date), video_id),
             w2 AS (PARTITION BY region, category_title, year(trending_date), month(trending_date), video_id ORDER BY trending_date))
WHERE rn = 1
GROUP BY ALL
