SELECT 'stg_questions' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows, count(*) AS total_rows FROM stg_questions
UNION ALL SELECT 'stg_questions', 'creation_date', count(*) FILTER (WHERE creation_date IS NULL), count(*) FROM stg_questions
UNION ALL SELECT 'stg_answers', 'id', count(*) FILTER (WHERE id IS NULL), count(*) FROM stg_answers
UNION ALL SELECT 'stg_answers', 'creation_date', count(*) FILTER (WHERE creation_date IS NULL), count(*) FROM stg_answers
UNION ALL SELECT 'stg_answers', 'parent_id', count(*) FILTER (WHERE parent_id IS NULL), count(*) FROM stg_answers
UNION ALL SELECT 'stg_users', 'id', count(*) FILTER (WHERE id IS NULL), count(*) FROM stg_users
UNION ALL SELECT 'stg_users', 'creation_date', count(*) FILTER (WHERE creation_date IS NULL), count(*) FROM stg_users
UNION ALL SELECT 'stg_tags', 'id', count(*) FILTER (WHERE id IS NULL), count(*) FROM stg_tags
UNION ALL SELECT 'stg_tags', 'tag_name', count(*) FILTER (WHERE tag_name IS NULL), count(*) FROM stg_tags
