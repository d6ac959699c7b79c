"""Technology trends: questions per tag over time, growth, top tags and
co-occurring tags.

All of them start from ``tagged_questions`` (distinct question-tag pairs with
the question's fact columns), so they never join two large tables; the only
shuffles are the aggregations, which Spark combines map-side first, so a hot
tag costs one partial row per task before the exchange.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qastar.functions import utc_month, utc_year
from qastar.operators import top_per_group


def questions_per_tag_month(tagged_questions: DataFrame) -> DataFrame:
    """Distinct questions per tag and UTC creation month."""
    return (
        tagged_questions.groupBy(
            "tag_id", "tag_name", utc_month("creation_date").alias("month")
        )
        .agg(F.count("question_id").alias("questions"))
        .select("tag_id", "tag_name", "month", "questions")
    )


def tag_questions_per_year(
    tagged_questions: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    year = utc_year("creation_date")
    return (
        tagged_questions.where(year.between(first_year, last_year))
        .groupBy("tag_id", "tag_name", year.alias("year"))
        .agg(F.count("question_id").alias("questions"))
    )


def tag_yearly_growth(
    tagged_questions: DataFrame, first_year: int = 2008, last_year: int = 2022
) -> DataFrame:
    """Per tag and year, questions against the year before and the growth ratio.

    The prior year's count is 0 when the tag had none that year (and always in
    the first year); growth is NULL when the prior count is 0.
    """
    counts = tag_questions_per_year(tagged_questions, first_year, last_year)
    by_tag = Window.partitionBy("tag_id").orderBy("year")
    prior = (
        F.when(F.lag("year").over(by_tag) == F.col("year") - 1, F.lag("questions").over(by_tag))
        .otherwise(F.lit(0))
        .cast("long")
    )
    with_prior = counts.withColumn("prior_questions", prior)
    growth = F.when(
        F.col("prior_questions") > 0,
        (F.col("questions") - F.col("prior_questions")).cast("double")
        / F.col("prior_questions"),
    )
    return with_prior.select(
        "tag_id",
        "tag_name",
        F.col("year").cast("int").alias("year"),
        "questions",
        "prior_questions",
        growth.alias("growth"),
    )


def top_tags_per_year(tagged_questions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` tags with most questions in each UTC creation year.

    Ties go to the smaller tag name (binary order, NULL last), then tag id.
    """
    year = utc_year("creation_date")
    counts = tagged_questions.groupBy(year.alias("year"), "tag_id", "tag_name").agg(
        F.count("question_id").alias("questions")
    )
    ranked = top_per_group(
        counts,
        ["year"],
        [F.col("questions").desc(), F.col("tag_name").asc_nulls_last(), F.col("tag_id").asc()],
        k,
    )
    return ranked.select(
        F.col("year").cast("int").alias("year"),
        F.col("rank").cast("int").alias("rank"),
        "tag_id",
        "tag_name",
        "questions",
    )


def tag_cooccurrence(tagged_questions: DataFrame) -> DataFrame:
    """Pairs of different tags on the same question, with their shared questions.

    The tags of one question are gathered by ``question_id`` and paired inside
    that question only, so the work per question is bounded by its own tag list.
    """
    per_question = tagged_questions.groupBy("question_id").agg(
        F.array_sort(F.collect_set(F.struct("tag_id", "tag_name"))).alias("tags")
    )
    pairs = per_question.select(
        F.explode(
            F.flatten(
                F.transform(
                    "tags",
                    lambda a: F.transform(
                        F.filter("tags", lambda b: b["tag_id"] > a["tag_id"]),
                        lambda b: F.struct(a.alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("pair")
    )
    return (
        pairs.groupBy(
            F.col("pair.a.tag_id").alias("tag_a"),
            F.col("pair.b.tag_id").alias("tag_b"),
            F.col("pair.a.tag_name").alias("tag_a_name"),
            F.col("pair.b.tag_name").alias("tag_b_name"),
        )
        .agg(F.count(F.lit(1)).alias("questions"))
    )


def tag_adoption_flows(tagged_questions: DataFrame) -> DataFrame:
    """Per year, how many users first asked about one tag after using another the year before.

    Questions become one row per user, tag and year before anything is joined,
    so a busy user counts by the tags they use and not by their questions.
    """
    used = (
        tagged_questions.where(F.col("owner_user_id").isNotNull())
        .select("owner_user_id", "tag_id", "tag_name", utc_year("creation_date").alias("year"))
        .distinct()
    )
    before = used.select(
        "owner_user_id",
        (F.col("year") + 1).alias("year"),
        F.col("tag_id").alias("from_tag_id"),
        F.col("tag_name").alias("from_tag_name"),
    )
    adopted = used.groupBy(
        "owner_user_id", F.col("tag_id").alias("to_tag_id"), F.col("tag_name").alias("to_tag_name")
    ).agg(F.min("year").alias("year"))
    return (
        adopted.join(before, ["owner_user_id", "year"])
        .groupBy("year", "from_tag_id", "from_tag_name", "to_tag_id", "to_tag_name")
        .agg(F.count(F.lit(1)).alias("users"))
    )


# Cost of every further period: the higher it is, the stronger a break must be.
BREAK_COST = 5.0


def periods_of_steady_share(counts: np.ndarray, totals: np.ndarray, break_cost: float) -> list[tuple[int, int]]:
    """(first, last) month of each period when a series is cut where its share changes.

    A period of ``c`` of ``n`` questions costs ``-c * ln(c / n)``, and every cut
    ``break_cost``; the cheapest way to cut up to each month extends one to an
    earlier month.
    """
    months = len(counts)
    c, n = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (counts, totals))
    best, start = np.full(months + 1, -break_cost), np.zeros(months + 1, int)
    for end in range(1, months + 1):
        held, asked = c[end] - c[:end], n[end] - n[:end]
        cost = -held * np.log(np.where(held > 0, held, asked) / asked)
        whole = best[:end] + break_cost + cost
        start[end] = whole.argmin()
        best[end] = whole[start[end]]
    periods, end = [], months
    while end:
        periods.append((start[end], end - 1))
        end = start[end]
    return periods[::-1]


def tag_trend_breaks(
    fact_questions: DataFrame, tagged_questions: DataFrame, break_cost: float = BREAK_COST
) -> DataFrame:
    """Per tag, the periods between lasting changes of its share of all questions.

    Growth of the whole site is no break. Every tag's periods cover all months in
    which anything was asked; a steady tag has one. Each tag is one small group of
    monthly counts, however many questions it has.
    """
    # One row a month.
    site = fact_questions.groupBy(utc_month("creation_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    site = site.where("month IS NOT NULL").orderBy("month").toPandas()
    months, totals = site["month"].tolist(), site["n"].to_numpy()
    place = {month: i for i, month in enumerate(months)}

    def cut(tag: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(months), np.int64)
        counts[tag["month"].map(place)] = tag["questions"]
        rows = []
        for first, last in periods_of_steady_share(counts, totals, break_cost):
            held = int(counts[first:last + 1].sum())
            share = held / int(totals[first:last + 1].sum())
            rows.append((tag["tag_id"].iat[0], tag["tag_name"].iat[0], months[first], months[last], held, share))
        return pd.DataFrame(rows, columns=["tag_id", "tag_name", "first_month", "last_month", "questions", "share"])

    return questions_per_tag_month(tagged_questions).groupBy("tag_id").applyInPandas(
        cut, "tag_id long, tag_name string, first_month date, last_month date, questions long, share double"
    )
