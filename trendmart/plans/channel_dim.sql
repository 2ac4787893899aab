SELECT CAST(row_number() OVER (ORDER BY channel_title) AS BIGINT) AS channel_key, channel_title
FROM (SELECT DISTINCT channel_title FROM cleansed_snapshots)
