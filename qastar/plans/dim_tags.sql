SELECT * FROM dim_tags
