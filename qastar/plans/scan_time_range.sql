SELECT * FROM fact_questions
WHERE creation_date >= TIMESTAMPTZ '2014-03-01 00:00:00+00'
  AND creation_date < TIMESTAMPTZ '2014-04-01 00:00:00+00'
