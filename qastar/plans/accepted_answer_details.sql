SELECT q.question_id, a.answer_id, a.owner_user_id AS answerer_user_id,
       a.score AS answer_score,
       (epoch_us(a.creation_date) - epoch_us(q.creation_date)) / 3600000000.0 AS hours_to_answer,
       coalesce(a.owner_user_id = q.owner_user_id, false) AS is_self_answer
FROM fact_questions q
JOIN distinct_answers a
  ON a.question_id = q.question_id AND a.answer_id = q.accepted_answer_id
