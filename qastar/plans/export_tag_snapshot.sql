SELECT id, tag_name, "count", excerpt_post_id, wiki_post_id, DATE '2023-02-01' AS snapshot_date FROM tags
