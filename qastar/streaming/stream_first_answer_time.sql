SELECT question_id, count(*) AS answers,
       arg_min(answer_id, (creation_date, answer_id)) AS first_answer_id,
       min(creation_date) AS first_answer_date
FROM distinct_answers
GROUP BY question_id
