SELECT CAST(year(publish_time) * 10000 + month(publish_time) * 100 + day(publish_time) AS INTEGER) AS publish_time_key,
       publish_time, CAST(year(publish_time) AS INTEGER) AS year, CAST(month(publish_time) AS INTEGER) AS month,
       CAST(day(publish_time) AS INTEGER) AS day
FROM (SELECT DISTINCT publish_time FROM cleansed_snapshots)
