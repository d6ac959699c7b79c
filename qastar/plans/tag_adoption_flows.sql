WITH used AS (
    SELECT DISTINCT owner_user_id, tag_id, tag_name, year(creation_date)::INTEGER AS year
    FROM tagged_questions WHERE owner_user_id IS NOT NULL
),
adopted AS (
    SELECT owner_user_id, tag_id, tag_name, min(year) AS year FROM used GROUP BY ALL
)
SELECT a.year, u.tag_id AS from_tag_id, u.tag_name AS from_tag_name,
       a.tag_id AS to_tag_id, a.tag_name AS to_tag_name, count(*) AS users
FROM adopted a JOIN used u ON u.owner_user_id = a.owner_user_id AND u.year = a.year - 1
GROUP BY ALL
