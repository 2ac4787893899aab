SELECT CAST(row_number() OVER (ORDER BY category_title) AS BIGINT) AS category_key, category_title
FROM (SELECT DISTINCT category_title FROM cleansed_snapshots)
