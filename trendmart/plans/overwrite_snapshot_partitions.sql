-- The US reload keeps rows whose trending-day text starts with 18, i.e. cleansed US rows of 2018.
WITH first_load AS (SELECT region, year, month, count(*) AS n FROM cleansed_snapshots GROUP BY ALL),
reload AS (SELECT region, year, month, count(*) AS n FROM cleansed_snapshots
           WHERE region = 'US' AND year(trending_date) = 2018 GROUP BY ALL)
SELECT f.region, f.year, f.month, coalesce(r.n, f.n) AS row_count
FROM first_load f LEFT JOIN reload r ON f.region = r.region AND f.year = r.year AND f.month = r.month
