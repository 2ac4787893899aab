SELECT r.region, r.category_id, count(*) AS rows
FROM trending_rows r
WHERE r.category_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_items c WHERE c.region = r.region AND c.category_id = r.category_id
                  AND c.category_title IS NOT NULL)
GROUP BY ALL
