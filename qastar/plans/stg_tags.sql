SELECT * FROM stg_tags
