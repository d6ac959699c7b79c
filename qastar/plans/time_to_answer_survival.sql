WITH times AS (
    SELECT t.tag_id, t.tag_name, r.first_answer_date IS NOT NULL AS answered,
           greatest(0, floor((epoch_us(coalesce(r.first_answer_date, TIMESTAMPTZ '2023-01-01 00:00:00+00'))
                              - epoch_us(r.creation_date)) / 3600000000))::BIGINT AS hours
    FROM tagged_questions t JOIN answer_response_times r USING (question_id)
), counts AS (
    SELECT tag_id, tag_name, hours, count(*) AS questions,
           count(*) FILTER (WHERE answered) AS answered
    FROM times GROUP BY ALL
), risk AS (
    SELECT *, sum(questions) OVER (PARTITION BY tag_id ORDER BY hours DESC) AS at_risk FROM counts
)
SELECT tag_id, tag_name, hours, at_risk::BIGINT AS at_risk, answered,
       product(1 - answered / at_risk::DOUBLE) OVER (PARTITION BY tag_id ORDER BY hours) AS share_waiting
FROM risk WHERE answered > 0
