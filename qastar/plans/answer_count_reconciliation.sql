WITH counted AS (
    SELECT q.question_id, q.answer_count,
           (SELECT count(*) FROM distinct_answers a WHERE a.question_id = q.question_id)
               AS counted_answers
    FROM fact_questions q
)
SELECT question_id, answer_count, counted_answers, answer_count - counted_answers AS difference
FROM counted
WHERE answer_count IS NULL OR answer_count <> counted_answers
