SELECT 'stg_questions' AS table_name, count(*) AS row_count FROM stg_questions
UNION ALL SELECT 'stg_answers', count(*) FROM stg_answers
UNION ALL SELECT 'stg_users', count(*) FROM stg_users
UNION ALL SELECT 'stg_tags', count(*) FROM stg_tags
