WITH daily AS (
  SELECT video_id, region, trending_date, max(views) AS views, max(likes) AS likes, max(dislikes) AS dislikes,
         max(comment_count) AS comment_count
  FROM cleansed_snapshots GROUP BY ALL),
prev AS (
  SELECT *, lag(views) OVER w AS pv, lag(likes) OVER w AS pl, lag(dislikes) OVER w AS pd, lag(comment_count) OVER w AS pc
  FROM daily WINDOW w AS (PARTITION BY video_id, region ORDER BY trending_date))
SELECT video_id, region, trending_date, 'views' AS counter, pv AS previous_value, views AS value FROM prev WHERE views < pv
UNION ALL SELECT video_id, region, trending_date, 'likes', pl, likes FROM prev WHERE likes < pl
UNION ALL SELECT video_id, region, trending_date, 'dislikes', pd, dislikes FROM prev WHERE dislikes < pd
UNION ALL SELECT video_id, region, trending_date, 'comment_count', pc, comment_count FROM prev WHERE comment_count < pc
