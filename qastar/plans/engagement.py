"""User engagement and site volume.

Owner aggregations are map-side combined before the shuffle, so the busiest
owner (a tenth of all answers) adds one partial row per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qastar.functions import utc_month, utc_year
from qastar.plans.staging import FIRST_YEAR, LAST_YEAR


def distinct_answers(fact_answers: DataFrame) -> DataFrame:
    """One row per answer id; rows sharing an id are exact copies."""
    return fact_answers.dropDuplicates(["answer_id"])


def answers_with_acceptance(fact_questions: DataFrame, fact_answers: DataFrame) -> DataFrame:
    """Distinct answers with ``is_accepted``: the answer is its own question's accepted one."""
    accepted = fact_questions.where(F.col("accepted_answer_id").isNotNull()).select(
        "question_id", F.col("accepted_answer_id").alias("answer_id"), F.lit(True).alias("is_accepted")
    )
    return distinct_answers(fact_answers).join(
        accepted, ["question_id", "answer_id"], "left"
    ).withColumn("is_accepted", F.coalesce("is_accepted", F.lit(False)))


def user_engagement(
    dim_users: DataFrame, fact_questions: DataFrame, fact_answers: DataFrame
) -> DataFrame:
    """Per user: questions asked, answers given, accepted answers, answer score, first post."""
    asked = fact_questions.where(F.col("owner_user_id").isNotNull()).groupBy(
        F.col("owner_user_id").alias("user_id")
    ).agg(F.count(F.lit(1)).alias("questions"), F.min("creation_date").alias("first_question"))
    answered = (
        answers_with_acceptance(fact_questions, fact_answers)
        .where(F.col("owner_user_id").isNotNull())
        .groupBy(F.col("owner_user_id").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("answers"),
            F.sum(F.col("is_accepted").cast("long")).alias("accepted_answers"),
            F.sum("score").alias("answer_score"),
            F.min("creation_date").alias("first_answer"),
        )
    )
    joined = dim_users.select("user_id", "display_name").join(asked, "user_id", "left").join(
        answered, "user_id", "left"
    )
    return joined.select(
        "user_id",
        "display_name",
        F.coalesce("questions", F.lit(0)).cast("long").alias("questions"),
        F.coalesce("answers", F.lit(0)).cast("long").alias("answers"),
        F.coalesce("accepted_answers", F.lit(0)).cast("long").alias("accepted_answers"),
        F.coalesce("answer_score", F.lit(0)).cast("long").alias("answer_score"),
        F.least("first_question", "first_answer").alias("first_post_date"),
    )


def _posts_by_owner(fact_questions: DataFrame, fact_answers: DataFrame) -> DataFrame:
    """(owner, creation_date, is_question) over questions and distinct answers."""
    questions = fact_questions.select(
        "owner_user_id", "creation_date", F.lit(True).alias("is_question")
    )
    answers = distinct_answers(fact_answers).select(
        "owner_user_id", "creation_date", F.lit(False).alias("is_question")
    )
    return questions.unionByName(answers)


def user_monthly_activity(fact_questions: DataFrame, fact_answers: DataFrame) -> DataFrame:
    """Per owner and UTC month: questions and distinct answers created."""
    posts = _posts_by_owner(fact_questions, fact_answers).where(
        F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull()
    )
    return posts.groupBy(
        F.col("owner_user_id").alias("user_id"), utc_month("creation_date").alias("month")
    ).agg(
        F.sum(F.col("is_question").cast("long")).alias("questions"),
        F.sum((~F.col("is_question")).cast("long")).alias("answers"),
    )


def monthly_post_volume(
    fact_questions: DataFrame, fact_answers: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Per UTC month: questions, distinct answers and new users created."""
    events = (
        fact_questions.select("creation_date", F.lit("q").alias("kind"))
        .unionByName(distinct_answers(fact_answers).select("creation_date", F.lit("a").alias("kind")))
        .unionByName(dim_users.select("creation_date", F.lit("u").alias("kind")))
        .where(F.col("creation_date").isNotNull())
    )

    def count_of(kind: str):
        return F.sum((F.col("kind") == kind).cast("long"))

    return events.groupBy(utc_month("creation_date").alias("month")).agg(
        count_of("q").alias("questions"),
        count_of("a").alias("answers"),
        count_of("u").alias("new_users"),
    )


def active_users_per_month(fact_questions: DataFrame, fact_answers: DataFrame) -> DataFrame:
    """Per UTC month: distinct posting owners, askers and answerers."""
    per_owner = (
        _posts_by_owner(fact_questions, fact_answers)
        .where(F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull())
        .groupBy(utc_month("creation_date").alias("month"), "owner_user_id")
        .agg(
            F.max(F.col("is_question").cast("long")).alias("asked"),
            F.max((~F.col("is_question")).cast("long")).alias("answered"),
        )
    )
    return per_owner.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("asked").alias("askers"),
        F.sum("answered").alias("answerers"),
    )


def user_retention_cohorts(
    dim_users: DataFrame, fact_questions: DataFrame, fact_answers: DataFrame
) -> DataFrame:
    """Per join month and later month: the cohort's users, and how many post again then.

    Users post again in every month with a post of theirs but their first one.
    A month in which nobody of a cohort does has a row as well.
    """
    joined = dim_users.select("user_id", utc_month("creation_date").alias("join_month")).where(
        F.col("join_month").isNotNull()
    )
    active = user_monthly_activity(fact_questions, fact_answers).select("user_id", "month")
    first = active.groupBy("user_id").agg(F.min("month").alias("first_month"))
    returning = (
        active.join(first, "user_id").where(F.col("month") > F.col("first_month"))
        .join(joined, "user_id")
        .groupBy("join_month", "month").agg(F.count(F.lit(1)).alias("returning_users"))
    )
    start = F.greatest(F.add_months("join_month", 1), F.lit(f"{FIRST_YEAR}-01-01").cast("date"))
    end = F.lit(f"{LAST_YEAR}-12-01").cast("date")
    cohorts = (
        joined.groupBy("join_month").agg(F.count(F.lit(1)).alias("users"))
        .withColumn("start", start).where(F.col("start") <= end)
        .select("join_month", "users", F.explode(F.sequence("start", end, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    )
    counted = F.coalesce("returning_users", F.lit(0))
    return cohorts.join(returning, ["join_month", "month"], "left").select(
        "join_month", "month", "users", counted.alias("returning_users"),
        (counted / F.col("users")).alias("share"),
    )


def first_question_outcomes(fact_questions: DataFrame, answer_response_times: DataFrame) -> DataFrame:
    """Per year of users' first questions: how many asked again, by whether it was answered within a day."""
    first = (
        fact_questions.where(F.col("owner_user_id").isNotNull())
        .groupBy("owner_user_id")
        .agg(F.min(F.struct("creation_date", "question_id")).alias("first"), F.count(F.lit(1)).alias("asked"))
        .select("first.question_id", utc_year("first.creation_date").alias("year"), "asked")
    )
    times = answer_response_times.select("question_id", "hours_to_first_answer")
    within_day = F.coalesce(F.col("hours_to_first_answer") <= 24, F.lit(False))
    again = F.count_if(F.col("asked") > 1)
    return (
        first.join(times, "question_id", "left")
        .groupBy("year", within_day.alias("answered_within_day"))
        .agg(F.count(F.lit(1)).alias("users"), again.alias("asked_again"),
             (again / F.count(F.lit(1))).alias("return_rate"))
    )
