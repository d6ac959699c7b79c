SELECT question_id, creation_date, score, answer_count, has_accepted_answer
FROM fact_questions q
WHERE NOT EXISTS (SELECT 1 FROM fact_answers a WHERE a.question_id = q.question_id)
