WITH counts AS (
    SELECT CAST(year(creation_date AT TIME ZONE 'UTC') AS INTEGER) AS year, tag_id, tag_name,
           count(*) AS questions
    FROM tagged_questions GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY year ORDER BY questions DESC, tag_name ASC NULLS LAST, tag_id ASC
    ) AS INTEGER) AS rank
    FROM counts
)
SELECT year, rank, tag_id, tag_name, questions FROM ranked WHERE rank <= 10
