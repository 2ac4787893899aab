SELECT category_title, list_sort(list(DISTINCT category_id)) AS ids, list_sort(list(DISTINCT region)) AS regions
FROM category_items WHERE category_id IS NOT NULL AND category_title IS NOT NULL
GROUP BY ALL
