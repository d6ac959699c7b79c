WITH per_tag AS (
    SELECT t.tag_id, t.tag_name, a.owner_user_id AS user_id,
           count(*) AS accepted_answers, CAST(sum(a.score) AS BIGINT) AS accepted_score
    FROM tagged_questions t
    JOIN answers_with_acceptance a ON a.question_id = t.question_id
    WHERE a.is_accepted AND a.owner_user_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY tag_id ORDER BY accepted_answers DESC, accepted_score DESC, user_id ASC
    ) AS INTEGER) AS rank
    FROM per_tag
)
SELECT tag_id, tag_name, rank, user_id, accepted_answers, accepted_score
FROM ranked WHERE rank <= 5
