WITH existing AS (SELECT DISTINCT channel_title FROM cleansed_snapshots WHERE trending_date < DATE '2018-03-01'),
fresh AS (SELECT DISTINCT channel_title FROM cleansed_snapshots
          WHERE channel_title NOT IN (SELECT channel_title FROM existing))
SELECT CAST(row_number() OVER (ORDER BY channel_title) AS BIGINT) AS channel_key, channel_title, false AS is_new
FROM existing
UNION ALL
SELECT CAST((SELECT count(*) FROM existing) + row_number() OVER (ORDER BY channel_title) AS BIGINT), channel_title, true
FROM fresh
