WITH posts AS (
    SELECT 'posts_questions' AS table_name, id, creation_date FROM posts_questions
    UNION ALL SELECT 'posts_answers', id, creation_date FROM posts_answers
)
SELECT table_name, id, creation_date,
       CASE WHEN creation_date IS NULL THEN 'no_creation_date'
            WHEN creation_date < TIMESTAMPTZ '2008-01-01 00:00:00+00' THEN 'before_range'
            ELSE 'after_range' END AS reason
FROM posts
WHERE creation_date IS NULL
   OR creation_date < TIMESTAMPTZ '2008-01-01 00:00:00+00'
   OR creation_date >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
