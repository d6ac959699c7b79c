SELECT 'posts_questions' AS table_name, count(*) AS row_count FROM raw_questions
UNION ALL SELECT 'posts_answers', count(*) FROM raw_answers
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'tags', count(*) FROM tags
