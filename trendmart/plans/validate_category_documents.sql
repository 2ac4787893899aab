WITH items AS (
  SELECT region, CAST(pos - 1 AS INTEGER) AS position, item
  FROM (SELECT region, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM category_docs)),
flags AS (
  SELECT region, position, item.id AS id,
         item.id IS NULL OR NOT regexp_full_match(item.id, '[0-9]+') AS bad,
         item.snippet IS NULL OR item.snippet.title IS NULL AS no_title,
         CASE WHEN regexp_full_match(item.id, '[0-9]+') THEN regexp_replace(item.id, '^0+(.)', '\1') END AS norm
  FROM items)
SELECT region, position, id, 'bad_id' AS problem FROM flags WHERE bad
UNION ALL SELECT region, position, id, 'no_title' FROM flags WHERE no_title
UNION ALL SELECT f.region, f.position, f.id, 'repeated_id' FROM flags f
  WHERE f.norm IS NOT NULL AND EXISTS (SELECT 1 FROM flags g WHERE g.region = f.region AND g.norm = f.norm AND g.position < f.position)
