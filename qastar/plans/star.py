"""The star schema built lazily from a folder of source tables.

``Star`` wires the raw filter, staging and mart models together as one
DataFrame plan per table. Nothing is computed until an action runs, so every
query that uses it is planned end to end by Catalyst, with filters and column
pruning reaching the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from qastar.plans import marts, staging
from qastar.session import configure
from qastar.sources.tables import scan_table


class Star:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        first_year: int = staging.FIRST_YEAR,
        last_year: int = staging.LAST_YEAR,
    ) -> None:
        self.spark = configure(spark)
        self.source_dir = source_dir
        self.first_year = first_year
        self.last_year = last_year

    def source(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.source_dir, name)

    # Raw layer: what the loads deliver from the landed files.
    @cached_property
    def raw_questions(self) -> DataFrame:
        return staging.raw_posts(self.source("posts_questions"), self.first_year, self.last_year)

    @cached_property
    def raw_answers(self) -> DataFrame:
        return staging.raw_posts(self.source("posts_answers"), self.first_year, self.last_year)

    # Staging layer.
    @cached_property
    def stg_questions(self) -> DataFrame:
        return staging.stg_questions(self.raw_questions)

    @cached_property
    def stg_answers(self) -> DataFrame:
        return staging.stg_answers(self.raw_answers)

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.source("users"))

    @cached_property
    def stg_tags(self) -> DataFrame:
        return staging.stg_tags(self.source("tags"))

    # Marts.
    @cached_property
    def fact_questions(self) -> DataFrame:
        return marts.fact_questions(self.stg_questions)

    @cached_property
    def fact_answers(self) -> DataFrame:
        return marts.fact_answers(self.stg_answers)

    @cached_property
    def dim_users(self) -> DataFrame:
        return marts.dim_users(self.stg_users)

    @cached_property
    def dim_tags(self) -> DataFrame:
        return marts.dim_tags(self.stg_tags)

    @cached_property
    def question_tag_tokens(self) -> DataFrame:
        return marts.question_tag_tokens(self.stg_questions)

    @cached_property
    def bridge_question_tags(self) -> DataFrame:
        return marts.bridge_question_tags(self.stg_questions, self.dim_tags)

    @cached_property
    def tagged_questions(self) -> DataFrame:
        return marts.tagged_questions(self.stg_questions, self.dim_tags)
