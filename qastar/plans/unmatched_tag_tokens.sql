SELECT token, count(*) AS occurrences, count(DISTINCT question_id) AS questions
FROM question_tag_tokens t
WHERE NOT EXISTS (SELECT 1 FROM dim_tags d WHERE d.tag_name = t.token)
GROUP BY token
