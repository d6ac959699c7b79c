SELECT id, display_name, about_me, age, creation_date, last_access_date, location, reputation, up_votes, down_votes, views, profile_image_url, website_url FROM user_snapshots WHERE snapshot_date = DATE '2023-01-01'
