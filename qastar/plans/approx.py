"""Approximate aggregates with stated error bounds.

Distinct counts use Spark's HyperLogLog++ sketch and quantiles its
Greenwald-Khanna sketch; both are merged from partial sketches, so a hot month
or year costs one sketch per task rather than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qastar.functions import utc_month, utc_year
from qastar.plans.engagement import _posts_by_owner

# HyperLogLog++ relative standard deviation; estimates must stay within 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_active_users_per_month(fact_questions: DataFrame, fact_answers: DataFrame) -> DataFrame:
    """Estimated distinct posting owners per UTC month."""
    posts = _posts_by_owner(fact_questions, fact_answers).where(
        F.col("owner_user_id").isNotNull() & F.col("creation_date").isNotNull()
    )
    return posts.groupBy(utc_month("creation_date").alias("month")).agg(
        F.approx_count_distinct("owner_user_id", DISTINCT_RSD).cast("long").alias("approx_active_users")
    )


def approx_response_time_quantiles(answer_response_times: DataFrame) -> DataFrame:
    """Estimated 0.5, 0.9 and 0.99 quantiles of hours to first answer per creation year."""
    answered = answer_response_times.where(F.col("hours_to_first_answer").isNotNull())
    quantiles = F.percentile_approx(
        "hours_to_first_answer", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        answered.groupBy(utc_year("creation_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("answered"), quantiles.alias("q"))
        .select(
            F.col("year").cast("int").alias("year"),
            "answered",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_heavy_hitter_tags(bridge: DataFrame, share: float = 0.01) -> DataFrame:
    """Tags carrying at least ``share`` of all bridge rows, with their row counts.

    The tag key space is bounded by the tag dimension, so per-tag counts are
    combined map-side and are exact; exact counts are within any stated error.
    The total is taken over the per-tag counts, one row per tag.
    """
    counts = bridge.groupBy("tag_id", "tag_name").agg(F.count(F.lit(1)).alias("estimated_rows"))
    total = F.sum("estimated_rows").over(Window.partitionBy(F.lit(0)))
    return (
        counts.withColumn("total", total)
        .where(F.col("estimated_rows") >= F.lit(share) * F.col("total"))
        .select("tag_id", "tag_name", "estimated_rows")
    )
