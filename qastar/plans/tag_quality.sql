SELECT tag_id, tag_name, count(*) AS questions,
       CAST(sum(CASE WHEN has_accepted_answer THEN 1 ELSE 0 END) AS BIGINT) AS accepted,
       sum(CASE WHEN has_accepted_answer THEN 1 ELSE 0 END) / count(*)::DOUBLE AS acceptance_rate,
       avg(score) AS avg_score,
       avg(days_active) AS avg_days_active
FROM tagged_questions
GROUP BY ALL
