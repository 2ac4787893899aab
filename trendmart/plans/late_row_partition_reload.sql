SELECT region, year, month, count(*) AS row_count,
       bool_or(ingested_at >= TIMESTAMP '2018-04-01 00:00:00') AS rewritten
FROM cleansed_snapshots GROUP BY ALL
