"""Mart models: the star schema published from the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qastar.functions import elapsed_days, presence_flag, split_literal, trim_whitespace
from qastar.operators import checked_broadcast, delimited_tokens

# Storage layout of the mart tables.
LAYOUT = {
    "fact_questions": {"monthly": True, "cluster": ["owner_user_id", "question_id"]},
    "fact_answers": {"monthly": True, "cluster": ["owner_user_id", "question_id"]},
    "dim_users": {"monthly": False, "cluster": ["user_id"]},
    "dim_tags": {"monthly": False, "cluster": ["tag_id"]},
}

# Tags a tag dimension may hold and still be shipped whole to every task.
TAG_BROADCAST_ROWS = 1_000_000


def _question_fact_columns() -> list:
    return [
        F.col("id").alias("question_id"),
        F.col("owner_user_id"),
        F.col("accepted_answer_id"),
        F.col("title"),
        F.col("score"),
        F.col("view_count"),
        F.col("answer_count"),
        F.col("comment_count"),
        F.col("favorite_count"),
        F.col("creation_date"),
        F.col("last_edit_date"),
        F.col("last_activity_date"),
        F.col("last_editor_user_id"),
        presence_flag("accepted_answer_id").alias("has_accepted_answer"),
        elapsed_days("last_activity_date", "creation_date").alias("days_active"),
    ]


def fact_questions(stg_questions: DataFrame) -> DataFrame:
    """One row per staged question with an accepted-answer flag and days active.

    ``answer_count`` is the source's value. ``days_active`` counts whole 24-hour
    periods from creation to last activity, truncated toward zero.
    """
    return stg_questions.select(*_question_fact_columns())


def fact_answers(stg_answers: DataFrame) -> DataFrame:
    """One row per staged answer row; duplicates and orphans stay."""
    return stg_answers.select(
        F.col("id").alias("answer_id"),
        F.col("parent_id").alias("question_id"),
        "owner_user_id",
        "score",
        "comment_count",
        "creation_date",
        "last_edit_date",
        "last_activity_date",
        "last_editor_user_id",
        presence_flag("community_owned_date").alias("is_community_owned"),
    )


def dim_users(stg_users: DataFrame) -> DataFrame:
    """Current attributes of each staged user, without history."""
    return stg_users.select(
        F.col("id").alias("user_id"),
        "display_name",
        "creation_date",
        "last_access_date",
        "location",
        "reputation",
        "up_votes",
        "down_votes",
    )


def dim_tags(stg_tags: DataFrame) -> DataFrame:
    """Tag id, name and the source's site-wide usage count."""
    return stg_tags.select(
        F.col("id").alias("tag_id"),
        "tag_name",
        F.col("count").alias("tag_count"),
    )


def tagged_questions(stg_questions: DataFrame, dim_tags: DataFrame) -> DataFrame:
    """Distinct (question, tag) pairs of the bridge, with the question's fact columns.

    Equal to the distinct ``(question_id, tag_id)`` pairs of the bridge joined
    to ``fact_questions``, but built in one pass over the staged questions: each
    row's trimmed tokens are made distinct inside the row, and the fact columns
    travel with them, so neither a shuffle join of two large tables nor a
    shuffle for distinct pairs is needed.
    """
    tokens = F.array_distinct(
        F.transform(split_literal("tags", "|"), lambda piece: trim_whitespace(piece))
    )
    rows = stg_questions.where(F.col("tags").isNotNull()).select(
        *_question_fact_columns(), F.explode(tokens).alias("token")
    )
    tags = _known_tags(dim_tags)
    return rows.join(tags, rows["token"] == tags["tag_name"], "inner").drop("token")


def _known_tags(dim_tags: DataFrame) -> DataFrame:
    return checked_broadcast(
        dim_tags.where(F.col("tag_name").isNotNull()).select("tag_id", "tag_name"),
        TAG_BROADCAST_ROWS,
    )


def question_tag_tokens(stg_questions: DataFrame) -> DataFrame:
    """Each staged question's tag string unnested into trimmed tokens.

    Splits at every ``|`` keeping empty tokens; positions count from 1.
    """
    return delimited_tokens(stg_questions, "id", "tags", "|", id_out="question_id")


def bridge_question_tags(stg_questions: DataFrame, dim_tags: DataFrame) -> DataFrame:
    """One row per tag token of a staged question that names a known tag.

    Exact, case-sensitive match on the trimmed token. Repeated tokens and names
    held by two tags give repeated rows; unknown tokens and NULL names vanish.
    The tag dimension is broadcast when its size is within bounds, so popular
    tags never concentrate in one shuffle partition.
    """
    tokens = question_tag_tokens(stg_questions)
    tags = _known_tags(dim_tags)
    return tokens.join(tags, tokens["token"] == tags["tag_name"], "inner").select(
        "question_id", "tag_id", "tag_name"
    )
