WITH ranked AS (
    SELECT owner_user_id, question_id, creation_date,
           row_number() OVER (PARTITION BY owner_user_id ORDER BY creation_date, question_id) AS rn,
           count(*) OVER (PARTITION BY owner_user_id) AS asked
    FROM fact_questions WHERE owner_user_id IS NOT NULL
)
SELECT year(f.creation_date)::INTEGER AS year,
       coalesce(r.hours_to_first_answer <= 24, false) AS answered_within_day,
       count(*) AS users, count(*) FILTER (WHERE asked > 1) AS asked_again,
       (count(*) FILTER (WHERE asked > 1)) / count(*)::DOUBLE AS return_rate
FROM ranked f LEFT JOIN answer_response_times r USING (question_id)
WHERE rn = 1 GROUP BY ALL
