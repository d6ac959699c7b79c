WITH snapshots AS (
    SELECT * EXCLUDE (snapshot_date), snapshot_date FROM user_snapshots
    UNION ALL
    SELECT *, DATE '2023-02-01' AS snapshot_date FROM users
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) AS rn FROM snapshots
)
SELECT id AS user_id, display_name, creation_date, last_access_date, location, reputation,
       up_votes, down_votes, snapshot_date AS last_seen_date
FROM latest WHERE rn = 1
