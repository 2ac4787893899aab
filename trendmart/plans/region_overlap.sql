WITH vr AS (SELECT DISTINCT video_id, region FROM cleansed_snapshots),
regions AS (SELECT DISTINCT region FROM vr)
SELECT a.region AS region_a, b.region AS region_b,
       (SELECT count(*) FROM vr x JOIN vr y ON x.video_id = y.video_id WHERE x.region = a.region AND y.region = b.region)
         AS shared_videos
FROM regions a JOIN regions b ON a.region < b.region
