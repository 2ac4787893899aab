-- Each listed day compared with the region's previous listed day, list against list.
WITH listed AS (SELECT DISTINCT region, trending_date, video_id FROM cleansed_snapshots),
days AS (SELECT region, trending_date, row_number() OVER (PARTITION BY region ORDER BY trending_date) AS day_no
         FROM (SELECT DISTINCT region, trending_date FROM listed)),
lists AS (SELECT d.region, d.trending_date, d.day_no, l.video_id FROM days d JOIN listed l USING (region, trending_date))
SELECT d.region, d.trending_date,
       (SELECT count(*) FROM lists c WHERE c.region = d.region AND c.day_no = d.day_no) AS videos,
       CASE WHEN d.day_no = 1 THEN NULL ELSE
         (SELECT count(*) FROM lists c WHERE c.region = d.region AND c.day_no = d.day_no
            AND NOT EXISTS (SELECT 1 FROM lists p WHERE p.region = c.region AND p.day_no = c.day_no - 1 AND p.video_id = c.video_id)) END AS entered,
       CASE WHEN d.day_no = 1 THEN NULL ELSE
         (SELECT count(*) FROM lists p WHERE p.region = d.region AND p.day_no = d.day_no - 1
            AND NOT EXISTS (SELECT 1 FROM lists c WHERE c.region = p.region AND c.day_no = p.day_no + 1 AND c.video_id = p.video_id)) END AS "left"
FROM days d
