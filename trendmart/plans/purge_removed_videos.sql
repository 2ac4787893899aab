-- Rows per table over all cleansed snapshots, and over those of videos never reported as removed.
WITH removed AS (SELECT DISTINCT video_id FROM trending_rows WHERE video_error_or_removed AND video_id IS NOT NULL),
marked AS (SELECT s.*, s.video_id NOT IN (SELECT video_id FROM removed) AS kept FROM cleansed_snapshots s)
SELECT 'snapshot_table' AS table_name, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after FROM marked
UNION ALL SELECT 'video_dim', count(DISTINCT (video_id, title)), count(DISTINCT (video_id, title)) FILTER (kept) FROM marked
UNION ALL SELECT 'channel_dim', count(DISTINCT channel_title), count(DISTINCT channel_title) FILTER (kept) FROM marked
UNION ALL SELECT 'category_dim', count(DISTINCT category_title), count(DISTINCT category_title) FILTER (kept) FROM marked
UNION ALL SELECT 'region_dim', count(DISTINCT region), count(DISTINCT region) FILTER (kept) FROM marked
UNION ALL SELECT 'date_dim', count(DISTINCT publish_time), count(DISTINCT publish_time) FILTER (kept) FROM marked
UNION ALL SELECT 'video_fact', count(*), count(*) FILTER (video_id NOT IN (SELECT video_id FROM removed)) FROM natural_fact
