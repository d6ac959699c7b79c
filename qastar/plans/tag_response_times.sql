SELECT t.tag_id, t.tag_name, count(*) AS questions,
       count(r.first_answer_date) AS answered,
       median(r.hours_to_first_answer) AS median_hours_to_first_answer,
       sum(CASE WHEN r.hours_to_first_answer <= 24 THEN 1 ELSE 0 END) / count(*)::DOUBLE
           AS share_within_day
FROM tagged_questions t
LEFT JOIN answer_response_times r USING (question_id)
GROUP BY ALL
