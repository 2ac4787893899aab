SELECT video_id, count(DISTINCT region) AS region_count, list_sort(list(DISTINCT region)) AS regions,
       arg_min(region, (trending_date, region)) AS first_region
FROM cleansed_snapshots GROUP BY ALL HAVING count(DISTINCT region) >= 2
