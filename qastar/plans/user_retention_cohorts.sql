WITH posts AS (
    SELECT DISTINCT owner_user_id AS user_id,
           CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS month
    FROM (SELECT owner_user_id, creation_date FROM fact_questions
          UNION ALL SELECT owner_user_id, creation_date FROM fact_answers)
    WHERE owner_user_id IS NOT NULL
), members AS (
    SELECT user_id, CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS join_month
    FROM dim_users WHERE creation_date IS NOT NULL
), months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series(TIMESTAMP '2008-01-01', TIMESTAMP '2022-12-01', INTERVAL 1 MONTH) AS s(m)
), cohorts AS (
    SELECT join_month, count(*) AS users FROM members GROUP BY 1
), again AS (
    SELECT join_month, p.month, count(*) AS returning_users
    FROM members JOIN posts p USING (user_id)
    WHERE EXISTS (SELECT 1 FROM posts e WHERE e.user_id = p.user_id AND e.month < p.month)
    GROUP BY ALL
)
SELECT c.join_month, m.month, c.users, coalesce(a.returning_users, 0) AS returning_users,
       coalesce(a.returning_users, 0) / c.users AS share
FROM cohorts c
JOIN months m ON m.month > c.join_month
LEFT JOIN again a ON a.join_month = c.join_month AND a.month = m.month
