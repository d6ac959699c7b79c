SELECT 'answer_question' AS check_name, a.answer_id AS row_id, a.question_id AS missing_id
FROM fact_answers a
WHERE NOT EXISTS (SELECT 1 FROM fact_questions q WHERE q.question_id = a.question_id)
UNION ALL
SELECT 'accepted_answer', q.question_id, q.accepted_answer_id
FROM fact_questions q
WHERE q.accepted_answer_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM fact_answers a
    WHERE a.answer_id = q.accepted_answer_id AND a.question_id = q.question_id)
UNION ALL
SELECT 'question_owner', q.question_id, q.owner_user_id
FROM fact_questions q
WHERE q.owner_user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_users u WHERE u.user_id = q.owner_user_id)
UNION ALL
SELECT 'answer_owner', a.answer_id, a.owner_user_id
FROM fact_answers a
WHERE a.owner_user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_users u WHERE u.user_id = a.owner_user_id)
