SELECT video_id, title, channel_title, category_title, publish_time, trending_date, views, likes, dislikes, comment_count, region, year, month FROM cleansed_snapshots
