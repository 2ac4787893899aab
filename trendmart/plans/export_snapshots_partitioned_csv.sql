SELECT region, year, month, count(*) AS row_count FROM cleansed_snapshots GROUP BY ALL
