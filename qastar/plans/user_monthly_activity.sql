WITH posts AS (
    SELECT owner_user_id, creation_date, 1 AS q, 0 AS a FROM fact_questions
    UNION ALL
    SELECT owner_user_id, creation_date, 0, 1 FROM distinct_answers
)
SELECT owner_user_id AS user_id,
       CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(sum(q) AS BIGINT) AS questions, CAST(sum(a) AS BIGINT) AS answers
FROM posts
WHERE owner_user_id IS NOT NULL AND creation_date IS NOT NULL
GROUP BY ALL
