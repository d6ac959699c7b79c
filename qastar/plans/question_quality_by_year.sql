SELECT CAST(year(creation_date AT TIME ZONE 'UTC') AS INTEGER) AS year,
       count(*) AS questions,
       CAST(sum(CASE WHEN has_accepted_answer THEN 1 ELSE 0 END) AS BIGINT) AS accepted,
       sum(CASE WHEN has_accepted_answer THEN 1 ELSE 0 END) / count(*)::DOUBLE AS acceptance_rate,
       avg(score) AS avg_score,
       median(score)::DOUBLE AS median_score,
       avg(view_count) AS avg_views
FROM fact_questions
GROUP BY ALL
