WITH posts AS (
    SELECT owner_user_id, creation_date, 'q' AS kind FROM fact_questions
    UNION ALL SELECT owner_user_id, creation_date, 'a' FROM distinct_answers
)
SELECT CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS month,
       count(DISTINCT owner_user_id) AS active_users,
       count(DISTINCT CASE WHEN kind = 'q' THEN owner_user_id END) AS askers,
       count(DISTINCT CASE WHEN kind = 'a' THEN owner_user_id END) AS answerers
FROM posts
WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL
GROUP BY ALL
