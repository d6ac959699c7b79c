SELECT q.question_id, q.owner_user_id, q.creation_date, q.score, q.has_accepted_answer,
       u.display_name AS owner_display_name, u.reputation AS owner_reputation,
       u.creation_date AS owner_creation_date
FROM fact_questions q
LEFT JOIN dim_users u ON u.user_id = q.owner_user_id
