WITH snapshots AS (
    SELECT * EXCLUDE (snapshot_date), snapshot_date FROM user_snapshots
    UNION ALL
    SELECT *, DATE '2023-02-01' AS snapshot_date FROM users
), dates AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS ordinal,
           lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM snapshots)
), rows AS (
    SELECT s.*, d.ordinal, d.next_date,
           lag(d.ordinal) OVER w AS prev_ordinal,
           lag(display_name) OVER w AS p_display_name, lag(location) OVER w AS p_location,
           lag(reputation) OVER w AS p_reputation, lag(up_votes) OVER w AS p_up_votes,
           lag(down_votes) OVER w AS p_down_votes
    FROM snapshots s JOIN dates d USING (snapshot_date)
    WINDOW w AS (PARTITION BY s.id ORDER BY d.ordinal)
), flagged AS (
    SELECT *, CASE WHEN prev_ordinal = ordinal - 1
                    AND display_name IS NOT DISTINCT FROM p_display_name
                    AND location IS NOT DISTINCT FROM p_location
                    AND reputation IS NOT DISTINCT FROM p_reputation
                    AND up_votes IS NOT DISTINCT FROM p_up_votes
                    AND down_votes IS NOT DISTINCT FROM p_down_votes
               THEN 0 ELSE 1 END AS starts_run
    FROM rows
), runs AS (
    SELECT *, sum(starts_run) OVER (PARTITION BY id ORDER BY ordinal) AS run FROM flagged
)
SELECT id AS user_id, display_name, location, reputation, up_votes, down_votes,
       arg_max_null(creation_date, ordinal) AS creation_date,
       arg_max_null(last_access_date, ordinal) AS last_access_date,
       min(snapshot_date) AS valid_from,
       arg_max_null(next_date, ordinal) AS valid_to,
       arg_max_null(next_date, ordinal) IS NULL AS is_current
FROM runs
GROUP BY id, run, display_name, location, reputation, up_votes, down_votes
