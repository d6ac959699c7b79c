WITH o AS (
    SELECT * EXCLUDE (snapshot_date) FROM user_snapshots WHERE snapshot_date = DATE '2023-01-01'
), n AS (
    SELECT * FROM users
), j AS (
    SELECT coalesce(o.id, n.id) AS user_id, o.id IS NOT NULL AS in_old, n.id IS NOT NULL AS in_new,
           list_filter([
               CASE WHEN o.display_name IS DISTINCT FROM n.display_name THEN 'display_name' END,
               CASE WHEN o.about_me IS DISTINCT FROM n.about_me THEN 'about_me' END,
               CASE WHEN o.age IS DISTINCT FROM n.age THEN 'age' END,
               CASE WHEN o.creation_date IS DISTINCT FROM n.creation_date THEN 'creation_date' END,
               CASE WHEN o.last_access_date IS DISTINCT FROM n.last_access_date THEN 'last_access_date' END,
               CASE WHEN o.location IS DISTINCT FROM n.location THEN 'location' END,
               CASE WHEN o.reputation IS DISTINCT FROM n.reputation THEN 'reputation' END,
               CASE WHEN o.up_votes IS DISTINCT FROM n.up_votes THEN 'up_votes' END,
               CASE WHEN o.down_votes IS DISTINCT FROM n.down_votes THEN 'down_votes' END,
               CASE WHEN o.views IS DISTINCT FROM n.views THEN 'views' END,
               CASE WHEN o.profile_image_url IS DISTINCT FROM n.profile_image_url THEN 'profile_image_url' END,
               CASE WHEN o.website_url IS DISTINCT FROM n.website_url THEN 'website_url' END
           ], lambda x: x IS NOT NULL) AS changed
    FROM o FULL OUTER JOIN n ON o.id = n.id
)
SELECT user_id,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN in_old AND in_new THEN changed ELSE []::VARCHAR[] END AS changed_columns
FROM j
WHERE NOT in_old OR NOT in_new OR len(changed) > 0
