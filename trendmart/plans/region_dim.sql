SELECT CAST(row_number() OVER (ORDER BY region) AS BIGINT) AS region_key, region
FROM (SELECT DISTINCT region FROM cleansed_snapshots)
