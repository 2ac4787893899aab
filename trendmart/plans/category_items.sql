-- Every listed item of every region's category document: integer id (digits-only text) and title.
SELECT region,
       CASE WHEN regexp_full_match(item.id, '[0-9]+') THEN TRY_CAST(item.id AS INTEGER) END AS category_id,
       item.snippet.title AS category_title
FROM (SELECT region, unnest(items) AS item FROM category_docs)
