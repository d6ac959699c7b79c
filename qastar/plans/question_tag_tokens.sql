SELECT * FROM question_tag_tokens
