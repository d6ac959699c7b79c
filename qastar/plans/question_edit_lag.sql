SELECT CAST(date_trunc('month', creation_date AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS questions,
       count(last_edit_date) AS edited,
       median(epoch_us(last_edit_date) - epoch_us(creation_date)) / 3600000000.0
           AS median_hours_to_last_edit
FROM stg_questions
GROUP BY ALL
