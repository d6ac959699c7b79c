WITH answers AS (
    SELECT owner_user_id AS user_id, creation_date FROM distinct_answers
    WHERE owner_user_id IS NOT NULL
), gaps AS (
    SELECT *, CASE WHEN lag(creation_date) OVER w IS NULL
                     OR epoch_us(creation_date) - epoch_us(lag(creation_date) OVER w) > 1800000000
                   THEN 1 ELSE 0 END AS starts
    FROM answers WINDOW w AS (PARTITION BY user_id ORDER BY creation_date)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY creation_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM gaps
)
SELECT user_id, min(creation_date) AS session_start, max(creation_date) AS session_end,
       count(*) AS answers
FROM numbered GROUP BY user_id, session
