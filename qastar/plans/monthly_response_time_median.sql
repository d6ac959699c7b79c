SELECT CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS questions,
       count(first_answer_date) AS answered,
       count(first_answer_date) / count(*)::DOUBLE AS answer_rate,
       median(hours_to_first_answer) AS median_hours_to_first_answer
FROM answer_response_times
GROUP BY ALL
