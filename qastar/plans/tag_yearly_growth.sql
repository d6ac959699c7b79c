WITH counts AS (
    SELECT tag_id, tag_name, CAST(year(creation_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
           count(*) AS questions
    FROM tagged_questions
    WHERE year(creation_date AT TIME ZONE 'UTC') BETWEEN 2008 AND 2022
    GROUP BY ALL
)
SELECT c.tag_id, c.tag_name, c.year, c.questions,
       coalesce(p.questions, 0) AS prior_questions,
       CASE WHEN coalesce(p.questions, 0) > 0
            THEN (c.questions - p.questions) / p.questions::DOUBLE END AS growth
FROM counts c
LEFT JOIN counts p ON p.tag_id = c.tag_id AND p.year = c.year - 1
