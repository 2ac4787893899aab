-- Raw snapshot rows with title trimmed of U+0020, UTC publish date and yy.dd.MM trending day.
SELECT video_id, region, ingested_at AT TIME ZONE 'UTC' AS ingested_at, source_file,
       trending_date AS raw_trending_date, publish_time AS raw_publish_time,
       rtrim(ltrim(title, ' '), ' ') AS title, channel_title, category_id,
       CASE WHEN regexp_full_match(publish_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
            THEN CAST(try_strptime(substr(publish_time, 1, 19), '%Y-%m-%dT%H:%M:%S')
                      - CASE WHEN regexp_matches(publish_time, '[+-]\d{2}:\d{2}$')
                             THEN (CASE WHEN left(right(publish_time, 6), 1) = '-' THEN -1 ELSE 1 END)
                                  * (CAST(substr(right(publish_time, 6), 2, 2) AS INTEGER) * 60
                                     + CAST(right(publish_time, 2) AS INTEGER)) * INTERVAL 1 MINUTE
                             ELSE INTERVAL 0 MINUTE END
                      AS DATE) END AS publish_date,
       CASE WHEN regexp_full_match(trending_date, '\d{2}\.\d{2}\.\d{2}')
            THEN CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) END AS trending_day,
       views, likes, dislikes, comment_count, tags
FROM trending_rows
