SELECT id, display_name, about_me, age, creation_date, last_access_date, location, reputation, up_votes, down_votes, views, profile_image_url, website_url, DATE '2023-02-01' AS snapshot_date FROM users
