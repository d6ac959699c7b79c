WITH stored AS (
    SELECT 'stg_questions' AS table_name, creation_date FROM stg_questions
    UNION ALL SELECT 'stg_answers', creation_date FROM stg_answers
    UNION ALL SELECT 'stg_users', creation_date FROM stg_users
    UNION ALL SELECT 'fact_questions', creation_date FROM fact_questions
    UNION ALL SELECT 'fact_answers', creation_date FROM fact_answers
)
SELECT table_name,
       CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS creation_month,
       count(*) AS row_count
FROM stored GROUP BY ALL
