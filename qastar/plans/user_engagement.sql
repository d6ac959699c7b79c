WITH asked AS (
    SELECT owner_user_id AS user_id, count(*) AS questions, min(creation_date) AS first_question
    FROM fact_questions WHERE owner_user_id IS NOT NULL GROUP BY 1
), answered AS (
    SELECT owner_user_id AS user_id, count(*) AS answers,
           CAST(sum(CASE WHEN is_accepted THEN 1 ELSE 0 END) AS BIGINT) AS accepted_answers,
           CAST(sum(score) AS BIGINT) AS answer_score, min(creation_date) AS first_answer
    FROM answers_with_acceptance WHERE owner_user_id IS NOT NULL GROUP BY 1
)
SELECT u.user_id, u.display_name,
       coalesce(q.questions, 0) AS questions,
       coalesce(a.answers, 0) AS answers,
       coalesce(a.accepted_answers, 0) AS accepted_answers,
       coalesce(a.answer_score, 0) AS answer_score,
       least(q.first_question, a.first_answer) AS first_post_date
FROM dim_users u
LEFT JOIN asked q USING (user_id)
LEFT JOIN answered a USING (user_id)
