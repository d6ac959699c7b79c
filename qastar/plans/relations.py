"""Joins across the star schema: answers with their questions, questions with
their owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qastar.functions import hours_between


def answers_with_questions(fact_answers: DataFrame, fact_questions: DataFrame) -> DataFrame:
    """Every answer row with its question's attributes; orphans keep NULLs."""
    questions = fact_questions.select(
        "question_id",
        F.col("title").alias("question_title"),
        F.col("owner_user_id").alias("question_owner_user_id"),
        F.col("creation_date").alias("question_creation_date"),
        "accepted_answer_id",
    )
    joined = fact_answers.join(questions, "question_id", "left")
    return joined.select(
        "answer_id",
        "question_id",
        "owner_user_id",
        "score",
        "creation_date",
        "question_title",
        "question_owner_user_id",
        "question_creation_date",
        F.coalesce(F.col("accepted_answer_id") == F.col("answer_id"), F.lit(False)).alias(
            "is_accepted"
        ),
        hours_between("creation_date", "question_creation_date").alias("hours_after_question"),
    )


def questions_with_owners(fact_questions: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Every question with its owner's name, reputation and join date; unknown owners keep NULLs."""
    owners = dim_users.select(
        F.col("user_id").alias("owner_user_id"),
        F.col("display_name").alias("owner_display_name"),
        F.col("reputation").alias("owner_reputation"),
        F.col("creation_date").alias("owner_creation_date"),
    )
    return fact_questions.select(
        "question_id", "owner_user_id", "creation_date", "score", "has_accepted_answer"
    ).join(owners, "owner_user_id", "left").select(
        "question_id",
        "owner_user_id",
        "creation_date",
        "score",
        "has_accepted_answer",
        "owner_display_name",
        "owner_reputation",
        "owner_creation_date",
    )


def answers_with_reputation_then(answers: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each answer with its author's name and reputation in the last snapshot before it.

    ``snapshots`` holds id, snapshot_date, display_name and reputation; one is
    valid from 00:00 UTC of its date. Answers from before the author's first
    snapshot, or by an unknown author, stay with NULLs. Repeated answers count
    once. An author's snapshots travel as one short array, so the join gives one
    row an answer, and a busy author's answers can be split between tasks.
    """
    history = snapshots.groupBy(F.col("id").alias("owner_user_id")).agg(
        F.array_sort(F.collect_list(F.struct("snapshot_date", "display_name", "reputation"))).alias("history")
    )
    valid = F.filter(
        "history", lambda s: s["snapshot_date"].cast("timestamp") <= F.col("creation_date")
    )
    joined = answers.dropDuplicates(["id"]).join(history, "owner_user_id", "left")
    then = F.try_element_at(valid, F.lit(-1))
    return joined.withColumn("then", then).select(
        F.col("id").alias("answer_id"), "owner_user_id", "creation_date",
        "then.snapshot_date", "then.display_name", "then.reputation",
    )
