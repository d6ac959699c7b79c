SELECT * FROM fact_answers WHERE owner_user_id = 1009
