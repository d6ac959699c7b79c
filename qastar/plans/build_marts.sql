SELECT 'fact_questions' AS table_name, count(*) AS row_count FROM fact_questions
UNION ALL SELECT 'fact_answers', count(*) FROM fact_answers
UNION ALL SELECT 'dim_users', count(*) FROM dim_users
UNION ALL SELECT 'dim_tags', count(*) FROM dim_tags
UNION ALL SELECT 'bridge_question_tags', count(*) FROM bridge_question_tags
