SELECT * FROM fact_answers
