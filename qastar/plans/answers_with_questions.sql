SELECT a.answer_id, a.question_id, a.owner_user_id, a.score, a.creation_date,
       q.title AS question_title, q.owner_user_id AS question_owner_user_id,
       q.creation_date AS question_creation_date,
       coalesce(q.accepted_answer_id = a.answer_id, false) AS is_accepted,
       (epoch_us(a.creation_date) - epoch_us(q.creation_date)) / 3600000000.0
           AS hours_after_question
FROM fact_answers a
LEFT JOIN fact_questions q ON q.question_id = a.question_id
