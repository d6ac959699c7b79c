WITH events AS (
    SELECT creation_date, 'q' AS kind FROM fact_questions
    UNION ALL SELECT creation_date, 'a' FROM distinct_answers
    UNION ALL SELECT creation_date, 'u' FROM dim_users
)
SELECT CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(sum(CASE WHEN kind = 'q' THEN 1 ELSE 0 END) AS BIGINT) AS questions,
       CAST(sum(CASE WHEN kind = 'a' THEN 1 ELSE 0 END) AS BIGINT) AS answers,
       CAST(sum(CASE WHEN kind = 'u' THEN 1 ELSE 0 END) AS BIGINT) AS new_users
FROM events WHERE creation_date IS NOT NULL
GROUP BY ALL
