"""Declared schemas of the four sources, in source column order.

Questions and answers share their 20 column names but differ in five types:
``accepted_answer_id``, ``answer_count``, ``favorite_count`` and ``view_count``
are strings on answers, and ``parent_id`` is a string on questions.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, TS = T.LongType(), T.StringType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Question export columns and types, in source order.
POSTS_QUESTIONS = _struct(
    ("id", L),
    ("title", S),
    ("body", S),
    ("accepted_answer_id", L),
    ("answer_count", L),
    ("comment_count", L),
    ("community_owned_date", TS),
    ("creation_date", TS),
    ("favorite_count", L),
    ("last_activity_date", TS),
    ("last_edit_date", TS),
    ("last_editor_display_name", S),
    ("last_editor_user_id", L),
    ("owner_display_name", S),
    ("owner_user_id", L),
    ("parent_id", S),
    ("post_type_id", L),
    ("score", L),
    ("tags", S),
    ("view_count", L),
)

# Answer export columns and types, in source order.
POSTS_ANSWERS = _struct(
    ("id", L),
    ("title", S),
    ("body", S),
    ("accepted_answer_id", S),
    ("answer_count", S),
    ("comment_count", L),
    ("community_owned_date", TS),
    ("creation_date", TS),
    ("favorite_count", S),
    ("last_activity_date", TS),
    ("last_edit_date", TS),
    ("last_editor_display_name", S),
    ("last_editor_user_id", L),
    ("owner_display_name", S),
    ("owner_user_id", L),
    ("parent_id", L),
    ("post_type_id", L),
    ("score", L),
    ("tags", S),
    ("view_count", S),
)

# User snapshot columns and types, in source order.
USERS = _struct(
    ("id", L),
    ("display_name", S),
    ("about_me", S),
    ("age", S),
    ("creation_date", TS),
    ("last_access_date", TS),
    ("location", S),
    ("reputation", L),
    ("up_votes", L),
    ("down_votes", L),
    ("views", L),
    ("profile_image_url", S),
    ("website_url", S),
)

# Tag snapshot columns and types, in source order.
TAGS = _struct(
    ("id", L),
    ("tag_name", S),
    ("count", L),
    ("excerpt_post_id", L),
    ("wiki_post_id", L),
)

DECLARED = {
    "posts_questions": POSTS_QUESTIONS,
    "posts_answers": POSTS_ANSWERS,
    "users": USERS,
    "tags": TAGS,
}


def column_names(schema: T.StructType) -> list[str]:
    return [field.name for field in schema.fields]
