WITH snapshots AS (
    SELECT id AS user_id, snapshot_date, display_name, reputation FROM user_snapshots
    UNION ALL
    SELECT id, DATE '2023-02-01', display_name, reputation FROM users
), answers AS (
    SELECT DISTINCT id AS answer_id, owner_user_id, creation_date FROM posts_answers
), valid AS (
    SELECT a.answer_id, s.*, row_number() OVER (PARTITION BY a.answer_id ORDER BY s.snapshot_date DESC) AS rn
    FROM answers a JOIN snapshots s
      ON s.user_id = a.owner_user_id AND s.snapshot_date::TIMESTAMPTZ <= a.creation_date
)
SELECT a.answer_id, a.owner_user_id, a.creation_date, v.snapshot_date, v.display_name, v.reputation
FROM answers a LEFT JOIN valid v ON v.answer_id = a.answer_id AND v.rn = 1
