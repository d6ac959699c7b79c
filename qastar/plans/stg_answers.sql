SELECT * FROM stg_answers
