SELECT region, category_id, category_title FROM category_items
