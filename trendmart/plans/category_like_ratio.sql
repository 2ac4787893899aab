SELECT category_title, likes, dislikes,
       CASE WHEN likes + dislikes = 0 THEN NULL ELSE CAST(likes AS DOUBLE) / (likes + dislikes) END AS like_share
FROM (SELECT category_title, CAST(sum(l) AS BIGINT) AS likes, CAST(sum(d) AS BIGINT) AS dislikes
      FROM (SELECT category_title, video_id, max(likes) AS l, max(dislikes) AS d FROM cleansed_snapshots GROUP BY ALL)
      GROUP BY ALL)
