"""Routing new questions to the users who are likely to answer them.

Candidates for a question are the users with the most answers under each of its
tags, those who have helped its asker before, and the busiest answerers overall.
A logistic model weighs what is known of each pair of question and candidate.
It learns from questions of the last years, each seen with only the answers given
before those years, just as new questions will be.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qastar.operators import checked_broadcast, top_per_group
from qastar.operators.core import union_all
from qastar.plans.learning import SCORE_UNTIL, TRAIN_BEFORE
from qastar.session import stored

# Users named for a question.
NAMED = 10
# Candidates by tag, by asker and overall.
TAG_EXPERTS, HELPERS, BUSIEST = 50, 20, 50
# Years whose questions the model learns from, and years that count as recent.
LEARN_YEARS, RECENT_YEARS = 2, 1
FEATURES = ["answers", "recent", "in_tags", "to_asker"]
# Weights when no past question could teach any: the busiest answerers come first.
PRIOR_WEIGHTS = (1.0, 0.0, 0.0, 0.0)


def _years_before(moment: datetime, years: int) -> datetime:
    return moment - timedelta(days=365 * years)


def _candidates(questions: DataFrame, answers: DataFrame, tags: DataFrame, before: datetime) -> DataFrame:
    """(question_id, user_id, FEATURES) of every candidate, from answers before a moment.

    ``questions`` holds question_id and asker; ``answers`` each answer once, with
    its question's asker; ``tags`` distinct (question_id, tag_id).
    """
    known = answers.where(F.col("creation_date") < F.lit(before))
    recent = F.count_if(F.col("creation_date") >= F.lit(_years_before(before, RECENT_YEARS)))
    totals = stored(
        known.groupBy("user_id").agg(
            F.log1p(F.count(F.lit(1))).alias("answers"), F.log1p(recent).alias("recent")
        ),
        "answerers",
    )
    zero = F.lit(0.0)

    def first(counted: DataFrame, key: str, k: int) -> DataFrame:
        """The ``k`` users with the most answers for each key, with their totals."""
        order = [F.col("n").desc(), "user_id"]
        return top_per_group(counted, [key], order, k).drop("rank").join(checked_broadcast(totals), "user_id")

    by_tag = first(
        known.join(tags, "question_id").groupBy("tag_id", "user_id").agg(F.count(F.lit(1)).alias("n")),
        "tag_id", TAG_EXPERTS,
    )
    by_asker = first(
        known.where(F.col("asker").isNotNull()).groupBy("asker", "user_id").agg(F.count(F.lit(1)).alias("n")),
        "asker", HELPERS,
    )
    # At most BUSIEST rows, named in the plan.
    busiest = totals.orderBy(F.col("answers").desc(), "user_id").limit(BUSIEST).collect()
    anyone = F.array(*[
        F.struct(F.lit(r["user_id"]).alias("user_id"), F.lit(r["answers"]).alias("answers"),
                 F.lit(r["recent"]).alias("recent"))
        for r in busiest
    ])
    pairs = [
        questions.join(tags, "question_id").join(checked_broadcast(by_tag), "tag_id").select(
            "question_id", "asker", "user_id", "answers", "recent",
            F.log1p("n").alias("in_tags"), zero.alias("to_asker"),
        ),
        questions.join(by_asker, "asker").select(
            "question_id", "asker", "user_id", "answers", "recent",
            zero.alias("in_tags"), F.log1p("n").alias("to_asker"),
        ),
    ]
    if busiest:
        pairs.append(
            questions.select("question_id", "asker", F.inline(anyone)).select(
                "*", zero.alias("in_tags"), zero.alias("to_asker")
            )
        )
    own = F.col("user_id").eqNullSafe(F.col("asker"))
    return union_all(pairs).where(~own).groupBy("question_id", "user_id").agg(
        F.max("answers").alias("answers"), F.max("recent").alias("recent"),
        # In a fixed order, so that the sum is the same on every run.
        F.aggregate(F.array_sort(F.collect_list("in_tags")), zero, lambda s, x: s + x).alias("in_tags"),
        F.max("to_asker").alias("to_asker"),
    )


def learned_weights(candidates: DataFrame, answered: DataFrame) -> tuple[float, ...]:
    """Weight of each feature for telling those who answered from other candidates.

    Weights are rounded, so that the order in which tasks end cannot change them.
    """
    labelled = stored(
        candidates.join(answered.withColumn("label", F.lit(1.0)), ["question_id", "user_id"], "left")
        .na.fill(0.0, ["label"]),
        "answerer-training",
    )
    if labelled.select("label").distinct().count() < 2:
        return PRIOR_WEIGHTS
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled)
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(rows)
    return tuple(round(float(w), 3) for w in model.coefficients)


def recommend_answerers(
    fact_questions: DataFrame,
    fact_answers: DataFrame,
    bridge: DataFrame,
    before: datetime = TRAIN_BEFORE,
    until: datetime = SCORE_UNTIL,
) -> DataFrame:
    """(question_id, rank, user_id): ten likely answerers of each question in [before, until).

    Only what was posted before ``before`` is known to the model and the
    candidates. A question's own asker is never named. Questions without tags or
    asker get the busiest answerers; if fewer than ten users have answered
    anything, all of them are named.
    """
    asked = fact_questions.select("question_id", F.col("owner_user_id").alias("asker"), F.col("creation_date").alias("asked"))
    once = (
        fact_answers.where(F.col("owner_user_id").isNotNull() & (F.col("creation_date") < F.lit(before)))
        .select("answer_id", "question_id", F.col("owner_user_id").alias("user_id"), "creation_date")
        .dropDuplicates(["answer_id"])
    )
    answers = stored(once.join(asked.drop("asked"), "question_id", "left"), "known-answers")
    tags = stored(bridge.select("question_id", "tag_id").distinct(), "question-tags")
    start = _years_before(before, LEARN_YEARS)
    created = lambda a, b: asked.where((F.col("asked") >= F.lit(a)) & (F.col("asked") < F.lit(b))).drop("asked")
    past = _candidates(created(start, before), answers, tags, start)
    weights = learned_weights(past, answers.select("question_id", "user_id").distinct())
    score = sum((F.col(name) * weight for name, weight in zip(FEATURES, weights)), F.lit(0.0))
    named = _candidates(created(before, until), answers, tags, before).withColumn("score", F.round(score, 9))
    order = [F.col("score").desc(), "user_id"]
    return top_per_group(named, ["question_id"], order, NAMED).select("question_id", "rank", "user_id")
