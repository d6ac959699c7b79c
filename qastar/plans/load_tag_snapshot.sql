SELECT id, tag_name, "count", excerpt_post_id, wiki_post_id FROM tags
