"""Answer performance: response times, acceptance, experts and reconciliation.

Per-question answer statistics are computed once by ``question_id`` and joined
back on the same key, so Spark reuses one hash partitioning across the
aggregation and the joins.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qastar.functions import hours_between, utc_month, utc_year
from qastar.operators import top_per_group, with_median
from qastar.plans.engagement import answers_with_acceptance, distinct_answers
from qastar.session import stored


def answer_response_times(fact_questions: DataFrame, fact_answers: DataFrame) -> DataFrame:
    """Per question: answers, first answer date and hours, accepted answer date and hours."""
    per_question = (
        answers_with_acceptance(fact_questions, fact_answers)
        .groupBy("question_id")
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.min("creation_date").alias("first_answer_date"),
            F.min(F.when(F.col("is_accepted"), F.col("creation_date"))).alias(
                "accepted_answer_date"
            ),
        )
    )
    joined = fact_questions.select("question_id", "creation_date").join(
        per_question, "question_id", "left"
    )
    return joined.select(
        "question_id",
        "creation_date",
        F.coalesce("answers", F.lit(0)).cast("long").alias("answers"),
        "first_answer_date",
        hours_between("first_answer_date", "creation_date").alias("hours_to_first_answer"),
        "accepted_answer_date",
        hours_between("accepted_answer_date", "creation_date").alias("hours_to_accepted"),
    )


def monthly_response_time_median(answer_response_times: DataFrame) -> DataFrame:
    """Per UTC creation month: share answered and exact median hours to first answer."""
    rows = stored(
        answer_response_times.select(utc_month("creation_date").alias("month"), "hours_to_first_answer"),
        "response-times",
    )
    answered = F.count("hours_to_first_answer")
    summary = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("questions"),
        answered.alias("answered"),
        (answered / F.count(F.lit(1))).alias("answer_rate"),
    )
    return with_median(summary, rows, ["month"], "hours_to_first_answer", "median_hours_to_first_answer")


def tag_response_times(
    tagged_questions: DataFrame, answer_response_times: DataFrame
) -> DataFrame:
    """Per tag: questions, answered, median hours to first answer, share within a day."""
    times = answer_response_times.select("question_id", "hours_to_first_answer")
    rows = stored(
        tagged_questions.select("question_id", "tag_id", "tag_name")
        .join(times, "question_id", "left")
        .drop("question_id"),
        "response-times",
    )
    within_day = F.coalesce(F.col("hours_to_first_answer") <= 24, F.lit(False)).cast("long")
    summary = rows.groupBy("tag_id", "tag_name").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count("hours_to_first_answer").alias("answered"),
        (F.sum(within_day) / F.count(F.lit(1))).alias("share_within_day"),
    )
    return with_median(
        summary, rows, ["tag_id"], "hours_to_first_answer", "median_hours_to_first_answer"
    ).select(
        "tag_id", "tag_name", "questions", "answered", "median_hours_to_first_answer", "share_within_day"
    )


def tag_answer_latency_trend(
    tagged_questions: DataFrame, answer_response_times: DataFrame
) -> DataFrame:
    """Per tag and UTC year: median hours to the first answer, beside the year before's."""
    times = answer_response_times.select("question_id", "hours_to_first_answer")
    rows = stored(
        tagged_questions.select("question_id", "tag_id", "tag_name", utc_year("creation_date").alias("year"))
        .join(times, "question_id", "left")
        .drop("question_id"),
        "response-times",
    )
    summary = rows.groupBy("tag_id", "tag_name", "year").agg(
        F.count(F.lit(1)).alias("questions"), F.count("hours_to_first_answer").alias("answered")
    )
    yearly = with_median(
        summary, rows, ["tag_id", "year"], "hours_to_first_answer", "median_hours_to_first_answer"
    )
    before = F.lag(F.struct("year", "median_hours_to_first_answer")).over(
        Window.partitionBy("tag_id").orderBy("year")
    )
    return yearly.withColumn("before", before).select(
        "tag_id", "tag_name", F.col("year").cast("int").alias("year"), "questions", "answered",
        "median_hours_to_first_answer",
        F.when(
            F.col("before.year") == F.col("year") - 1, F.col("before.median_hours_to_first_answer")
        ).alias("prior_median_hours"),
    )


def accepted_answer_details(fact_questions: DataFrame, fact_answers: DataFrame) -> DataFrame:
    """Per question whose accepted answer exists: its author, score, hours, self-answer."""
    questions = fact_questions.where(F.col("accepted_answer_id").isNotNull()).select(
        "question_id",
        F.col("accepted_answer_id").alias("answer_id"),
        F.col("owner_user_id").alias("asker"),
        F.col("creation_date").alias("asked_at"),
    )
    answers = distinct_answers(fact_answers).select(
        "question_id", "answer_id", "owner_user_id", "score", "creation_date"
    )
    joined = questions.join(answers, ["question_id", "answer_id"], "inner")
    return joined.select(
        "question_id",
        "answer_id",
        F.col("owner_user_id").alias("answerer_user_id"),
        F.col("score").alias("answer_score"),
        hours_between("creation_date", "asked_at").alias("hours_to_answer"),
        F.coalesce(F.col("owner_user_id") == F.col("asker"), F.lit(False)).alias("is_self_answer"),
    )


def unanswered_questions(fact_questions: DataFrame, fact_answers: DataFrame) -> DataFrame:
    """Questions that no answer row points to."""
    return fact_questions.join(
        fact_answers.select("question_id"), "question_id", "left_anti"
    ).select("question_id", "creation_date", "score", "answer_count", "has_accepted_answer")


def top_answerers_per_tag(
    tagged_questions: DataFrame,
    fact_questions: DataFrame,
    fact_answers: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Per tag, the ``k`` owners with most accepted answers on its questions.

    Ties go to the higher accepted score, then the smaller user id.
    """
    accepted = (
        answers_with_acceptance(fact_questions, fact_answers)
        .where(F.col("is_accepted") & F.col("owner_user_id").isNotNull())
        .select("question_id", F.col("owner_user_id").alias("user_id"), "score")
    )
    per_tag = (
        tagged_questions.select("question_id", "tag_id", "tag_name")
        .join(accepted, "question_id", "inner")
        .groupBy("tag_id", "tag_name", "user_id")
        .agg(
            F.count(F.lit(1)).alias("accepted_answers"),
            F.sum("score").alias("accepted_score"),
        )
    )
    ranked = top_per_group(
        per_tag,
        ["tag_id"],
        [F.col("accepted_answers").desc(), F.col("accepted_score").desc(), F.col("user_id").asc()],
        k,
    )
    return ranked.select(
        "tag_id",
        "tag_name",
        F.col("rank").cast("int").alias("rank"),
        "user_id",
        "accepted_answers",
        "accepted_score",
    )


def answer_count_reconciliation(
    fact_questions: DataFrame, fact_answers: DataFrame
) -> DataFrame:
    """Questions whose reported answer count differs from the answers present."""
    counted = distinct_answers(fact_answers).groupBy("question_id").agg(
        F.count(F.lit(1)).alias("counted_answers")
    )
    joined = fact_questions.select("question_id", "answer_count").join(
        counted, "question_id", "left"
    ).withColumn("counted_answers", F.coalesce("counted_answers", F.lit(0)).cast("long"))
    return joined.where(
        F.col("answer_count").isNull() | (F.col("answer_count") != F.col("counted_answers"))
    ).select(
        "question_id",
        "answer_count",
        "counted_answers",
        (F.col("answer_count") - F.col("counted_answers")).alias("difference"),
    )


def time_to_answer_survival(
    tagged_questions: DataFrame, answer_response_times: DataFrame, observed_until: datetime
) -> DataFrame:
    """Per tag and hour with a first answer: the share of questions still waiting after it.

    The Kaplan-Meier estimate. A question without an answer counts as at risk up
    to ``observed_until``; leaving such questions out would make answers look
    faster than they are. Times are whole hours; answers dated before their
    question count as hour 0.
    """
    end = F.coalesce("first_answer_date", F.lit(observed_until))
    hours = F.greatest(F.floor(hours_between(end, "creation_date")), F.lit(0))
    times = answer_response_times.select(
        "question_id", hours.cast("long").alias("hours"), F.col("first_answer_date").isNotNull().alias("answered")
    )
    # One row for each tag and hour goes on.
    counts = (
        tagged_questions.select("question_id", "tag_id", "tag_name").join(times, "question_id")
        .groupBy("tag_id", "tag_name", "hours")
        .agg(F.count(F.lit(1)).alias("questions"), F.count_if("answered").alias("answered"))
    )
    tag = Window.partitionBy("tag_id", "tag_name")
    later = tag.orderBy(F.col("hours").desc())
    earlier = tag.orderBy("hours").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum("questions").over(later)).where("answered > 0")
    waiting = F.product(1 - F.col("answered") / F.col("at_risk")).over(earlier)
    return at_risk.select(
        "tag_id", "tag_name", "hours", "at_risk", "answered", waiting.alias("share_waiting")
    )
