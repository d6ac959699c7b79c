"""The report marts: trends, engagement, quality and answer performance, stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qastar.plans import engagement, marts, quality, response, trends
from qastar.plans.refresh import Warehouse
from qastar.session import configure
from qastar.sources import store

AREAS = {
    "technology_trends": ("questions_per_tag_month", "tag_yearly_growth"),
    "user_engagement": ("user_engagement", "active_users_per_month"),
    "question_quality": ("tag_quality", "question_quality_by_year"),
    "answer_performance": ("monthly_response_time_median", "tag_response_times"),
}


def build_report_marts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Store the eight report tables; (area, table_name, row_count) of each.

    Every report reads the same versions of the stored facts, and all of them go
    live together. A rerun replaces them.
    """
    configure(spark)
    questions, answers, users, tags = (
        store.read_table(spark, warehouse.marts(name))
        for name in ("fact_questions", "fact_answers", "dim_users", "dim_tags")
    )
    tagged = marts.tagged_questions(store.read_table(spark, warehouse.staging("stg_questions")), tags)
    times = response.answer_response_times(questions, answers)
    reports = {
        "questions_per_tag_month": trends.questions_per_tag_month(tagged),
        "tag_yearly_growth": trends.tag_yearly_growth(tagged),
        "user_engagement": engagement.user_engagement(users, questions, answers),
        "active_users_per_month": engagement.active_users_per_month(questions, answers),
        "tag_quality": quality.tag_quality(tagged),
        "question_quality_by_year": quality.question_quality_by_year(questions),
        "monthly_response_time_median": response.monthly_response_time_median(times),
        "tag_response_times": response.tag_response_times(tagged, times),
    }
    written = store.prepare_tables(
        {warehouse.reports(name): (df, store.Layout()) for name, df in reports.items()}
    )
    store.commit_tables(spark, list(written.values()))
    rows = [
        (area, name, written[warehouse.reports(name)].row_count)
        for area, names in AREAS.items() for name in names
    ]
    return spark.createDataFrame(rows, "area string, table_name string, row_count long")
