-- The star schema over the source tables, as DuckDB common table expressions.
-- Post rows are kept when their creation_date lies in [2008-01-01, 2023-01-01)
-- UTC; a question keeps its newest version by the same total order the Spark
-- models use.
raw_questions AS (
    SELECT * FROM posts_questions
    WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
      AND creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
),
raw_answers AS (
    SELECT * FROM posts_answers
    WHERE creation_date >= TIMESTAMPTZ '2008-01-01 00:00:00+00'
      AND creation_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
),
question_versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY last_activity_date DESC NULLS LAST,
                 accepted_answer_id DESC NULLS LAST,
                 answer_count DESC NULLS LAST,
                 comment_count DESC NULLS LAST,
                 favorite_count DESC NULLS LAST,
                 view_count DESC NULLS LAST,
                 score DESC NULLS LAST,
                 last_edit_date DESC NULLS LAST,
                 title ASC NULLS LAST,
                 community_owned_date ASC NULLS LAST,
                 creation_date ASC NULLS LAST,
                 last_editor_display_name ASC NULLS LAST,
                 last_editor_user_id ASC NULLS LAST,
                 owner_display_name ASC NULLS LAST,
                 owner_user_id ASC NULLS LAST,
                 parent_id ASC NULLS LAST,
                 post_type_id ASC NULLS LAST,
                 tags ASC NULLS LAST
    ) AS version_rank
    FROM raw_questions
),
stg_questions AS (
    SELECT id, title, body, accepted_answer_id, answer_count, comment_count,
           community_owned_date, creation_date, favorite_count, last_activity_date,
           last_edit_date, last_editor_display_name, last_editor_user_id,
           owner_display_name, owner_user_id, parent_id, post_type_id, score, tags,
           view_count
    FROM question_versions WHERE version_rank = 1
),
stg_answers AS (
    SELECT id, title, body, accepted_answer_id, answer_count, comment_count,
           community_owned_date, creation_date, favorite_count, last_activity_date,
           last_edit_date, last_editor_display_name, last_editor_user_id,
           owner_display_name, owner_user_id, parent_id, post_type_id, score, tags,
           view_count
    FROM raw_answers
),
stg_users AS (
    SELECT id, display_name, about_me, age, creation_date, last_access_date, location,
           reputation, up_votes, down_votes, views, profile_image_url, website_url
    FROM users
),
stg_tags AS (
    SELECT id, tag_name, "count", excerpt_post_id, wiki_post_id FROM tags
),
fact_questions AS (
    SELECT id AS question_id, owner_user_id, accepted_answer_id, title, score,
           view_count, answer_count, comment_count, favorite_count, creation_date,
           last_edit_date, last_activity_date, last_editor_user_id,
           accepted_answer_id IS NOT NULL AS has_accepted_answer,
           (epoch_us(last_activity_date) - epoch_us(creation_date)) // 86400000000
               AS days_active
    FROM stg_questions
),
fact_answers AS (
    SELECT id AS answer_id, parent_id AS question_id, owner_user_id, score,
           comment_count, creation_date, last_edit_date, last_activity_date,
           last_editor_user_id, community_owned_date IS NOT NULL AS is_community_owned
    FROM stg_answers
),
dim_users AS (
    SELECT id AS user_id, display_name, creation_date, last_access_date, location,
           reputation, up_votes, down_votes
    FROM stg_users
),
dim_tags AS (
    SELECT id AS tag_id, tag_name, "count" AS tag_count FROM stg_tags
),
tag_pieces AS (
    SELECT id AS question_id, string_split(tags, '|') AS pieces
    FROM stg_questions WHERE tags IS NOT NULL
),
question_tag_tokens AS (
    SELECT question_id,
           CAST(unnest(generate_series(1, len(pieces))) AS INTEGER) AS position,
           trim(unnest(pieces), chr(9) || chr(10) || chr(11) || chr(12) || chr(13)
                || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192)
                || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197)
                || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
                || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))
               AS token
    FROM tag_pieces
),
bridge_question_tags AS (
    SELECT t.question_id, d.tag_id, d.tag_name
    FROM question_tag_tokens t JOIN dim_tags d ON t.token = d.tag_name
),
tagged_questions AS (
    SELECT f.*, p.tag_id, p.tag_name
    FROM (SELECT DISTINCT question_id, tag_id, tag_name FROM bridge_question_tags) p
    JOIN fact_questions f USING (question_id)
),
distinct_answers AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY answer_id) AS copy_number
        FROM fact_answers
    ) WHERE copy_number = 1
),
answers_with_acceptance AS (
    SELECT a.*, coalesce(q.accepted_answer_id = a.answer_id, false) AS is_accepted
    FROM distinct_answers a
    LEFT JOIN fact_questions q ON q.question_id = a.question_id
),
answer_response_times AS (
    SELECT q.question_id, q.creation_date,
           coalesce(s.answers, 0) AS answers,
           s.first_answer_date,
           (epoch_us(s.first_answer_date) - epoch_us(q.creation_date)) / 3600000000.0
               AS hours_to_first_answer,
           s.accepted_answer_date,
           (epoch_us(s.accepted_answer_date) - epoch_us(q.creation_date)) / 3600000000.0
               AS hours_to_accepted
    FROM fact_questions q
    LEFT JOIN (
        SELECT question_id, count(*) AS answers, min(creation_date) AS first_answer_date,
               min(CASE WHEN is_accepted THEN creation_date END) AS accepted_answer_date
        FROM answers_with_acceptance GROUP BY question_id
    ) s USING (question_id)
)
