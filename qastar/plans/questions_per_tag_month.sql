SELECT tag_id, tag_name,
       CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS questions
FROM tagged_questions
GROUP BY ALL
