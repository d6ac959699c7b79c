"""Question quality per tag and per creation year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qastar.functions import hours_between, utc_month, utc_year
from qastar.operators import with_median
from qastar.session import stored


def tag_quality(tagged_questions: DataFrame) -> DataFrame:
    """Per tag: questions, accepted, acceptance rate, mean score and days active."""
    accepted = F.sum(F.col("has_accepted_answer").cast("long"))
    return tagged_questions.groupBy("tag_id", "tag_name").agg(
        F.count("question_id").alias("questions"),
        accepted.alias("accepted"),
        (accepted / F.count("question_id")).alias("acceptance_rate"),
        F.avg("score").alias("avg_score"),
        F.avg("days_active").alias("avg_days_active"),
    )


def question_quality_by_year(fact_questions: DataFrame) -> DataFrame:
    """Per UTC creation year: acceptance rate, mean and median score, mean views.

    The median is exact: the middle score, or the mean of the two middle ones.
    """
    rows = stored(
        fact_questions.select(
            utc_year("creation_date").alias("year"), "has_accepted_answer", "score", "view_count"
        ),
        "question-scores",
    )
    accepted = F.sum(F.col("has_accepted_answer").cast("long"))
    summary = rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("questions"),
        accepted.alias("accepted"),
        (accepted / F.count(F.lit(1))).alias("acceptance_rate"),
        F.avg("score").alias("avg_score"),
        F.avg("view_count").alias("avg_views"),
    )
    return with_median(summary, rows, ["year"], "score", "median_score").select(
        F.col("year").cast("int").alias("year"), "questions", "accepted",
        "acceptance_rate", "avg_score", "median_score", "avg_views",
    )


def question_edit_lag(stg_questions: DataFrame) -> DataFrame:
    """Per UTC creation month: median hours from creation to last edit of edited questions."""
    rows = stored(
        stg_questions.select(
            utc_month("creation_date").alias("month"),
            hours_between("last_edit_date", "creation_date").alias("hours"),
        ),
        "edit-lags",
    )
    summary = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("questions"), F.count("hours").alias("edited")
    )
    return with_median(summary, rows, ["month"], "hours", "median_hours_to_last_edit")
