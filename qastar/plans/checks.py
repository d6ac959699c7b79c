"""Data-quality checks that return failing rows instead of a pass/fail flag,
plus the quarantine of post rows the yearly export leaves out and the check
of source schemas against the declared ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qastar import schemas
from qastar.functions import utc_instant
from qastar.operators.core import union_all


def check_unique_keys(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Every key value occurring on more than one row of a staging table."""
    checked = [
        ("stg_questions", "id"),
        ("stg_answers", "id"),
        ("stg_users", "id"),
        ("stg_tags", "id"),
        ("stg_tags", "tag_name"),
    ]
    parts = []
    for table, column in checked:
        parts.append(
            staging[table]
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "key_value",
                "occurrences",
            )
        )
    return union_all(parts)


# Fields each staging table needs, in report order.
REQUIRED_FIELDS = {
    "stg_questions": ["id", "creation_date"],
    "stg_answers": ["id", "creation_date", "parent_id"],
    "stg_users": ["id", "creation_date"],
    "stg_tags": ["id", "tag_name"],
}


def check_required_fields(staging: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of the required fields, one row per field, passing ones included.

    One aggregation per table counts every field at once; ``stack`` turns the
    single result row into one row per field.
    """
    parts = []
    for table, columns in REQUIRED_FIELDS.items():
        counts = staging[table].agg(
            F.count(F.lit(1)).alias("total_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns],
        )
        stacked = ", ".join(f"'{c}', null_{c}" for c in columns)
        parts.append(
            counts.selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(columns)}, {stacked}) AS (column_name, null_rows)",
                "total_rows",
            )
        )
    return union_all(parts).select(
        "table_name", "column_name", F.col("null_rows").cast("long"), F.col("total_rows").cast("long")
    )


TEST_RESULTS = T.StructType(
    [
        T.StructField("test_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("failing_rows", T.LongType()),
        T.StructField("blocking", T.BooleanType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

# Tables that must have one row for each id. Answers may be repeated or have no
# question, so tests of them only warn.
ONE_ROW_PER_ID = ("stg_questions", "stg_users", "stg_tags")


def staging_tests(staging: Mapping[str, DataFrame]) -> DataFrame:
    """Every test of the staging tables with its number of failing rows.

    ``not_null`` counts NULLs in required fields, ``unique`` all rows that share
    their id, ``relationship`` the answers whose question is missing. Only the
    first two, on the ids of ``ONE_ROW_PER_ID``, are blocking.
    """
    missing = check_required_fields(staging).select(
        F.lit("not_null").alias("test_name"), "table_name", "column_name",
        F.col("null_rows").alias("failing_rows"),
    )
    repeated = [
        df.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n")).agg(
            F.lit("unique").alias("test_name"), F.lit(table).alias("table_name"),
            F.lit("id").alias("column_name"),
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("failing_rows"),
        )
        for table, df in staging.items()
    ]
    questions = staging["stg_questions"].select(F.col("id").alias("parent_id"))
    orphans = (
        staging["stg_answers"].where(F.col("parent_id").isNotNull())
        .join(questions, "parent_id", "left_anti")
        .agg(
            F.lit("relationship").alias("test_name"), F.lit("stg_answers").alias("table_name"),
            F.lit("parent_id").alias("column_name"), F.count(F.lit(1)).alias("failing_rows"),
        )
    )
    blocking = (
        F.col("test_name").isin("not_null", "unique")
        & (F.col("column_name") == "id") & F.col("table_name").isin(*ONE_ROW_PER_ID)
    )
    return union_all([missing, *repeated, orphans]).select(
        "*", blocking.alias("blocking"), (F.col("failing_rows") == 0).alias("passed")
    )


def check_references(
    fact_questions: DataFrame, fact_answers: DataFrame, dim_users: DataFrame
) -> DataFrame:
    """Fact rows whose question, accepted answer or owner cannot be found."""
    questions = fact_questions.select("question_id")
    users = dim_users.select(F.col("user_id").alias("owner_user_id"))
    answer_question = fact_answers.join(questions, "question_id", "left_anti").select(
        F.lit("answer_question").alias("check_name"),
        F.col("answer_id").alias("row_id"),
        F.col("question_id").alias("missing_id"),
    )
    accepted = (
        fact_questions.where(F.col("accepted_answer_id").isNotNull())
        .select("question_id", F.col("accepted_answer_id").alias("answer_id"))
        .join(fact_answers.select("question_id", "answer_id"), ["question_id", "answer_id"], "left_anti")
        .select(
            F.lit("accepted_answer").alias("check_name"),
            F.col("question_id").alias("row_id"),
            F.col("answer_id").alias("missing_id"),
        )
    )
    question_owner = (
        fact_questions.where(F.col("owner_user_id").isNotNull())
        .join(users, "owner_user_id", "left_anti")
        .select(
            F.lit("question_owner").alias("check_name"),
            F.col("question_id").alias("row_id"),
            F.col("owner_user_id").alias("missing_id"),
        )
    )
    answer_owner = (
        fact_answers.where(F.col("owner_user_id").isNotNull())
        .join(users, "owner_user_id", "left_anti")
        .select(
            F.lit("answer_owner").alias("check_name"),
            F.col("answer_id").alias("row_id"),
            F.col("owner_user_id").alias("missing_id"),
        )
    )
    return union_all([answer_question, accepted, question_owner, answer_owner])


def dropped_by_year_filter(
    sources: Mapping[str, DataFrame], first_year: int = 2008, last_year: int = 2022
) -> DataFrame:
    """Post rows the yearly export leaves out, with the reason.

    Together with the raw tables they account for every source row once.
    """
    start = utc_instant(f"{first_year}-01-01")
    end = utc_instant(f"{last_year + 1}-01-01")
    reason = (
        F.when(F.col("creation_date").isNull(), "no_creation_date")
        .when(F.col("creation_date") < start, "before_range")
        .when(F.col("creation_date") >= end, "after_range")
    )
    parts = [
        sources[table]
        .select(F.lit(table).alias("table_name"), "id", "creation_date", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        for table in ("posts_questions", "posts_answers")
    ]
    return union_all(parts)


SCHEMA_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("declared_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


SLICE_REPORT = T.StructType([T.StructField("slice", T.StringType()), *SCHEMA_REPORT.fields])


def schema_report(table: str, found: T.StructType, declared: T.StructType) -> list[tuple]:
    """Rows comparing a found schema with the declared one, by exact column name."""
    found_types = {f.name: f.dataType.simpleString() for f in found.fields}
    declared_types = {f.name: f.dataType.simpleString() for f in declared.fields}
    rows = []
    for name, dtype in declared_types.items():
        got = found_types.get(name)
        status = "missing" if got is None else ("ok" if got == dtype else "type_mismatch")
        rows.append((table, name, dtype, got, status))
    for name, got in found_types.items():
        if name not in declared_types:
            rows.append((table, name, None, got, "extra"))
    return rows


class MissingColumnError(ValueError):
    """A source lacks a declared column; loading it would fail in staging."""


def validate_source_schemas(
    spark: SparkSession, sources: Mapping[str, DataFrame], fail_on_missing: bool = True
) -> DataFrame:
    """Compare each source's columns and types with the declared schema.

    Only schemas are inspected; no data is read. A missing declared column
    raises ``MissingColumnError``; extra columns are reported with status
    ``extra`` and dropped later by staging.
    """
    rows = []
    for table, declared in schemas.DECLARED.items():
        rows.extend(schema_report(table, sources[table].schema, declared))
    missing = [r for r in rows if r[4] == "missing"]
    if missing and fail_on_missing:
        raise MissingColumnError(
            "missing declared columns: " + ", ".join(f"{r[0]}.{r[1]}" for r in missing)
        )
    return spark.createDataFrame(rows, SCHEMA_REPORT)


class ColumnTypeError(ValueError):
    """A declared column has another type than declared."""


def check_slices(table: str, slices: Mapping[object, T.StructType]) -> list[tuple]:
    """Compare every landed slice of a source with the declared schema, before loading.

    A declared column that any slice lacks raises ``MissingColumnError``, one of
    another type ``ColumnTypeError``. Returns the extra columns, which staging
    drops, as rows of ``SLICE_REPORT``.
    """
    rows = [
        (str(name), *row)
        for name, schema in slices.items()
        for row in schema_report(table, schema, schemas.DECLARED[table])
    ]
    for status, error in (("missing", MissingColumnError), ("type_mismatch", ColumnTypeError)):
        bad = [f"{r[1]}.{r[2]} in slice {r[0]}" for r in rows if r[5] == status]
        if bad:
            raise error(f"{status} declared columns: " + ", ".join(bad))
    return [row for row in rows if row[5] == "extra"]


def unmatched_tag_tokens(question_tag_tokens: DataFrame, dim_tags: DataFrame) -> DataFrame:
    """Distinct tag tokens that name no known tag, with their rows and questions.

    Tokens are counted before the lookup, so each distinct token is looked up once.
    """
    counted = question_tag_tokens.groupBy("token", "question_id").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.groupBy("token").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("questions")
    )
    known = dim_tags.select(F.col("tag_name").alias("token"))
    return counted.join(known, "token", "left_anti").select("token", "occurrences", "questions")
