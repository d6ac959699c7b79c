SELECT id, last_activity_date, version_rank FROM question_versions
