WITH keys AS (
    SELECT 'stg_questions' AS table_name, 'id' AS column_name, CAST(id AS VARCHAR) AS key_value FROM stg_questions
    UNION ALL SELECT 'stg_answers', 'id', CAST(id AS VARCHAR) FROM stg_answers
    UNION ALL SELECT 'stg_users', 'id', CAST(id AS VARCHAR) FROM stg_users
    UNION ALL SELECT 'stg_tags', 'id', CAST(id AS VARCHAR) FROM stg_tags
    UNION ALL SELECT 'stg_tags', 'tag_name', tag_name FROM stg_tags
)
SELECT table_name, column_name, key_value, count(*) AS occurrences
FROM keys WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
