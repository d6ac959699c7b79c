WITH yearly AS (
    SELECT t.tag_id, t.tag_name, CAST(year(q.creation_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
           count(*) AS questions, count(r.hours_to_first_answer) AS answered,
           median(r.hours_to_first_answer) AS median_hours_to_first_answer
    FROM (SELECT DISTINCT question_id, tag_id, tag_name FROM tagged_questions) t
    JOIN fact_questions q USING (question_id)
    LEFT JOIN answer_response_times r USING (question_id)
    GROUP BY ALL
)
SELECT y.*, p.median_hours_to_first_answer AS prior_median_hours
FROM yearly y
LEFT JOIN yearly p ON p.tag_id = y.tag_id AND p.year = y.year - 1
