SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, a.tag_name AS tag_a_name,
       b.tag_name AS tag_b_name, count(*) AS questions
FROM tagged_questions a
JOIN tagged_questions b ON a.question_id = b.question_id AND a.tag_id < b.tag_id
GROUP BY ALL
