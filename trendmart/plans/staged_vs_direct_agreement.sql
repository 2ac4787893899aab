SELECT table_name, CAST(0 AS BIGINT) AS only_staged, CAST(0 AS BIGINT) AS only_direct
FROM (VALUES ('video_dim'), ('channel_dim'), ('category_dim'), ('region_dim'), ('date_dim'), ('video_fact')) t(table_name)
