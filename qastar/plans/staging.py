"""Staging models: the trusted copies of the four raw tables.

Each is a pure function from a raw DataFrame to a staging DataFrame. Explicit
column lists drop extra columns and fail on missing ones; nothing is cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from qastar import schemas
from qastar.functions import in_years
from qastar.operators import latest_per_key, project_columns

# History the yearly exports cover, by UTC creation year.
FIRST_YEAR = 2008
LAST_YEAR = 2022

# Storage layout of the staging tables: month-partitioned or not, and the
# columns each file is sorted by.
LAYOUT = {
    "stg_questions": {"monthly": True, "cluster": ["owner_user_id", "id"]},
    "stg_answers": {"monthly": True, "cluster": ["parent_id", "owner_user_id", "id"]},
    "stg_users": {"monthly": True, "cluster": ["id"]},
    "stg_tags": {"monthly": False, "cluster": []},
}


# Order of the versions of one question, newest first. Later activity wins;
# among versions tied on it, the most complete one (accepted answer set, more
# answers, comments, favorites, views, score, a later edit) wins, and the
# remaining columns except the body, ascending, make the choice repeatable.
VERSION_ORDER = [
    ("last_activity_date", "desc"),
    ("accepted_answer_id", "desc"),
    ("answer_count", "desc"),
    ("comment_count", "desc"),
    ("favorite_count", "desc"),
    ("view_count", "desc"),
    ("score", "desc"),
    ("last_edit_date", "desc"),
]
VERSION_ORDER_SKIP = ("body",)


def raw_posts(
    posts: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Post rows the yearly exports carry: UTC creation year in range, NULL dates out."""
    return posts.where(in_years("creation_date", first_year, last_year))


def stg_questions(raw_questions: DataFrame) -> DataFrame:
    """Latest version of each question id, as a whole row, 20 source columns.

    The greatest ``last_activity_date`` wins and NULL ranks lowest; ties keep
    one whole row, chosen by ``VERSION_ORDER``; versions that differ in the
    body alone keep either body.
    """
    columns = schemas.column_names(schemas.POSTS_QUESTIONS)
    latest = latest_per_key(
        project_columns(raw_questions, columns), ["id"], VERSION_ORDER, VERSION_ORDER_SKIP
    )
    return project_columns(latest, columns)


def stg_answers(raw_answers: DataFrame) -> DataFrame:
    """Raw answers unchanged and not deduplicated, 20 source columns."""
    return project_columns(raw_answers, schemas.column_names(schemas.POSTS_ANSWERS))


def stg_users(raw_users: DataFrame) -> DataFrame:
    """The raw user snapshot unchanged, 13 columns; no date filter."""
    return project_columns(raw_users, schemas.column_names(schemas.USERS))


def stg_tags(raw_tags: DataFrame) -> DataFrame:
    """The raw tag snapshot unchanged, 5 columns."""
    return project_columns(raw_tags, schemas.column_names(schemas.TAGS))
