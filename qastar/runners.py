"""Ready-to-run jobs over a folder of source tables.

Every function here takes a ``SparkSession`` and the folder that holds the
source tables (``posts_questions``, ``posts_answers``, ``users``,
``user_snapshots`` and ``tags``, each as ``<name>.parquet``) and returns the
job's result as a DataFrame. Jobs that store tables write them below a fresh
folder inside the session's shared checkpoint folder and return what they read
back.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qastar import schemas
from qastar.operators import number_rows, total_order
from qastar.functions import utc_instant
from qastar.operators.core import union_all
from qastar.plans import (
    answerers,
    approx,
    checks,
    engagement,
    erasure,
    graph,
    incremental,
    learning,
    marts,
    quality,
    refresh,
    relations,
    reports,
    response,
    revisions,
    search,
    similarity,
    staging,
    trends,
)
from qastar.plans.star import Star
from qastar.session import new_run_dir
from qastar.sources import landing, store
from qastar.sources.tables import table_path
from qastar.streaming import jobs as stream_jobs


# The end of the loaded years: questions without an answer were watched until then.
OBSERVED_UNTIL = datetime(2023, 1, 1, tzinfo=timezone.utc)


# Staging ------------------------------------------------------------------
def stg_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of every question created 2008-2022 (UTC)."""
    return _stored_model(spark, source_dir, "stg_questions")


def stg_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answers created 2008-2022 (UTC), unchanged and not deduplicated."""
    return _stored_model(spark, source_dir, "stg_answers")


def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current user snapshot, unchanged."""
    return _stored_model(spark, source_dir, "stg_users")


def stg_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current tag snapshot, unchanged."""
    return Star(spark, source_dir).stg_tags


# Marts --------------------------------------------------------------------
def fact_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question fact with accepted-answer flag and whole days active."""
    return _stored_model(spark, source_dir, "fact_questions")


def fact_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer fact with community-owned flag; duplicates and orphans kept."""
    return _stored_model(spark, source_dir, "fact_answers")


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """User dimension: current attributes of every staged user."""
    return _stored_model(spark, source_dir, "dim_users")


def dim_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag dimension: id, name and the source's usage count."""
    return _stored_model(spark, source_dir, "dim_tags")


def bridge_question_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Question-to-tag bridge: one row per tag token that names a known tag."""
    _, paths = _store_models(spark, source_dir, ["stg_questions", "dim_tags"])
    bridge = marts.bridge_question_tags(*(store.read_table(spark, path) for path in paths.values()))
    bridge.createOrReplaceTempView("bridge_question_tags")
    return spark.table("bridge_question_tags")


# Building blocks of the staging and the bridge ------------------------------
def number_question_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank every raw question row within its id, newest activity first."""
    raw = Star(spark, source_dir).raw_questions
    order = total_order(raw, ["id"], staging.VERSION_ORDER, staging.VERSION_ORDER_SKIP)
    ranked = number_rows(raw, ["id"], order, out="version_rank")
    return ranked.select("id", "last_activity_date", "version_rank")


def question_tag_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged question's tag string unnested into trimmed tokens."""
    return Star(spark, source_dir).question_tag_tokens


# Technology trends ----------------------------------------------------------
def questions_per_tag_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct staged questions per tag and UTC creation month."""
    return trends.questions_per_tag_month(Star(spark, source_dir).tagged_questions)


def tag_yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tag's questions per year against the year before, with growth."""
    return trends.tag_yearly_growth(Star(spark, source_dir).tagged_questions)


def top_tags_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten tags of each creation year by distinct questions."""
    return trends.top_tags_per_year(Star(spark, source_dir).tagged_questions)


def tag_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of tags used together, with the number of shared questions."""
    return trends.tag_cooccurrence(Star(spark, source_dir).tagged_questions)


def tag_adoption_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags that users asked about in the year before they first asked about another."""
    return trends.tag_adoption_flows(Star(spark, source_dir).tagged_questions)


def tag_trend_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tag, the periods between lasting changes of its share of all questions."""
    star = Star(spark, source_dir)
    return trends.tag_trend_breaks(star.fact_questions, star.tagged_questions)


# Question quality -------------------------------------------------------------
def tag_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acceptance rate, mean score and mean days active per tag."""
    return quality.tag_quality(Star(spark, source_dir).tagged_questions)


def question_quality_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acceptance rate, mean and median score and mean views per creation year."""
    return quality.question_quality_by_year(Star(spark, source_dir).fact_questions)


# Engagement and volume --------------------------------------------------------
def user_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: questions, answers, accepted answers, answer score, first post."""
    star = Star(spark, source_dir)
    return engagement.user_engagement(star.dim_users, star.fact_questions, star.fact_answers)


def user_monthly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per owner and month: questions and answers created."""
    star = Star(spark, source_dir)
    return engagement.user_monthly_activity(star.fact_questions, star.fact_answers)


def monthly_post_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: questions, answers and new users."""
    star = Star(spark, source_dir)
    return engagement.monthly_post_volume(star.fact_questions, star.fact_answers, star.dim_users)


def active_users_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: distinct active users, askers and answerers."""
    star = Star(spark, source_dir)
    return engagement.active_users_per_month(star.fact_questions, star.fact_answers)


def user_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per join month, the share of users who post again in each later month."""
    star = Star(spark, source_dir)
    return engagement.user_retention_cohorts(star.dim_users, star.fact_questions, star.fact_answers)


def first_question_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether users ask again, by how soon their first question was answered."""
    star = Star(spark, source_dir)
    times = response.answer_response_times(star.fact_questions, star.fact_answers)
    return engagement.first_question_outcomes(star.fact_questions, times)


# Joins across the star -----------------------------------------------------------
def answers_with_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged answer with its question's attributes."""
    star = Star(spark, source_dir)
    return relations.answers_with_questions(star.fact_answers, star.fact_questions)


def questions_with_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each staged question with its owner's name, reputation and join date."""
    star = Star(spark, source_dir)
    return relations.questions_with_owners(star.fact_questions, star.dim_users)


# Answer performance --------------------------------------------------------------
def answer_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per question: answers, time to first and to accepted answer."""
    star = Star(spark, source_dir)
    return response.answer_response_times(star.fact_questions, star.fact_answers)


def monthly_response_time_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per creation month: share answered and median hours to first answer."""
    return response.monthly_response_time_median(answer_response_times(spark, source_dir))


def tag_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tag: share answered, median hours to first answer, share within a day."""
    star = Star(spark, source_dir)
    times = response.answer_response_times(star.fact_questions, star.fact_answers)
    return response.tag_response_times(star.tagged_questions, times)


def accepted_answer_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per question with an existing accepted answer: author, score, hours, self-answer."""
    star = Star(spark, source_dir)
    return response.accepted_answer_details(star.fact_questions, star.fact_answers)


def unanswered_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged questions without any staged answer."""
    star = Star(spark, source_dir)
    return response.unanswered_questions(star.fact_questions, star.fact_answers)


def top_answerers_per_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tag, the five users with most accepted answers."""
    star = Star(spark, source_dir)
    return response.top_answerers_per_tag(
        star.tagged_questions, star.fact_questions, star.fact_answers
    )


def answer_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions whose reported answer count differs from the answers present."""
    star = Star(spark, source_dir)
    return response.answer_count_reconciliation(star.fact_questions, star.fact_answers)


def time_to_answer_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tag and hour, the share of questions still waiting for an answer."""
    star = Star(spark, source_dir)
    times = response.answer_response_times(star.fact_questions, star.fact_answers)
    return response.time_to_answer_survival(star.tagged_questions, times, OBSERVED_UNTIL)


def answers_with_reputation_then(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each answer with its author's reputation when it was written."""
    star = Star(spark, source_dir)
    columns = ["id", "snapshot_date", "display_name", "reputation"]
    current = star.source("users").withColumn("snapshot_date", F.lit(RUN_DATE).cast("date"))
    snapshots = star.source("user_snapshots").select(columns).unionByName(current.select(columns))
    answers = star.source("posts_answers").select("id", "owner_user_id", "creation_date")
    return relations.answers_with_reputation_then(answers, snapshots)


# Data quality ----------------------------------------------------------------------
def _staging(star: Star) -> dict[str, DataFrame]:
    return {
        "stg_questions": star.stg_questions,
        "stg_answers": star.stg_answers,
        "stg_users": star.stg_users,
        "stg_tags": star.stg_tags,
    }


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values occurring more than once in the staging tables."""
    return checks.check_unique_keys(_staging(Star(spark, source_dir)))


def check_required_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the fields each staging table needs."""
    return checks.check_required_fields(_staging(Star(spark, source_dir)))


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose question, accepted answer or owner cannot be found."""
    star = Star(spark, source_dir)
    return checks.check_references(star.fact_questions, star.fact_answers, star.dim_users)


def dropped_by_year_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post rows outside the exported years, with the reason, kept as a table of their own."""
    star = Star(spark, source_dir)
    dropped = checks.dropped_by_year_filter(
        {name: star.source(name) for name in ("posts_questions", "posts_answers")},
        star.first_year,
        star.last_year,
    )
    path = _warehouse(spark, "quarantine").quarantine
    store.write_table(spark, dropped, path)
    return store.read_table(spark, path)


def validate_source_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source columns and types against the declared schemas."""
    star = Star(spark, source_dir)
    return checks.validate_source_schemas(
        spark, {name: star.source(name) for name in ("posts_questions", "posts_answers", "users", "tags")}
    )


def unmatched_tag_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag tokens on staged questions that the bridge drops because no tag has that name."""
    star = Star(spark, source_dir)
    return checks.unmatched_tag_tokens(star.question_tag_tokens, star.dim_tags)


def question_edit_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median hours from creation to last edit, per creation month."""
    return quality.question_edit_lag(Star(spark, source_dir).stg_questions)


def tag_answer_latency_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which technologies get slower answers over time."""
    star = Star(spark, source_dir)
    return response.tag_answer_latency_trend(
        star.tagged_questions, answer_response_times(spark, source_dir)
    )


# Landing, raw loads and the refresh -------------------------------------------------
RUN_DATE = "2023-02-01"
PREVIOUS_SNAPSHOT = "2023-01-01"


def _sources(star: Star) -> dict[str, DataFrame]:
    return {name: star.source(name) for name in refresh.SOURCES}


def _warehouse(spark: SparkSession, purpose: str) -> refresh.Warehouse:
    return refresh.Warehouse(new_run_dir(spark, purpose))


def _export_posts(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    star = Star(spark, source_dir)
    path = _warehouse(spark, f"export-{name}").landing(name)
    landing.export_by_year(star.source(name), path, refresh.DEFAULT_YEARS)
    schema = T.StructType(schemas.DECLARED[name].fields + [T.StructField("year", T.IntegerType())])
    return landing.read_landing(spark, path, schema)


def export_questions_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions landed as one Parquet directory per UTC creation year 2008-2022."""
    return _export_posts(spark, source_dir, "posts_questions")


def export_answers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answers landed as one Parquet directory per UTC creation year 2008-2022."""
    return _export_posts(spark, source_dir, "posts_answers")


def _export_snapshot(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    star = Star(spark, source_dir)
    path = _warehouse(spark, f"export-{name}").landing(name)
    landing.export_snapshot(star.source(name), path, RUN_DATE)
    return landing.read_snapshot_with_date(spark, path, RUN_DATE, schemas.DECLARED[name])


def export_user_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole users table landed under the run date's snapshot directory."""
    return _export_snapshot(spark, source_dir, "users")


def export_tag_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole tags table landed under the run date's snapshot directory."""
    return _export_snapshot(spark, source_dir, "tags")


def _load_posts(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    star = Star(spark, source_dir)
    warehouse = _warehouse(spark, f"load-{name}")
    landing.export_by_year(star.source(name), warehouse.landing(name), refresh.DEFAULT_YEARS)
    slices = landing.slice_schemas(spark, warehouse.landing(name), refresh.DEFAULT_YEARS)
    checks.check_slices(name, slices)
    loaded = landing.load_years(spark, warehouse.landing(name), refresh.DEFAULT_YEARS, slices)
    store.write_table(spark, loaded, warehouse.raw(name))
    return store.read_table(spark, warehouse.raw(name))


def load_raw_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw questions table, replaced from exactly the landed years 2008-2022."""
    return _load_posts(spark, source_dir, "posts_questions")


def load_raw_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw answers table, replaced from exactly the landed years 2008-2022."""
    return _load_posts(spark, source_dir, "posts_answers")


def load_user_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw users table loaded from one dated snapshot of the user history.

    The earlier monthly snapshots are landed by date, and only the
    2023-01-01 one is loaded.
    """
    star = Star(spark, source_dir)
    warehouse = _warehouse(spark, "load-users")
    path = warehouse.landing("users")
    landing.export_dated_snapshots(star.source("user_snapshots"), path)
    loaded = landing.load_snapshot(spark, path, PREVIOUS_SNAPSHOT)
    store.write_table(spark, loaded, warehouse.raw("users"))
    return store.read_table(spark, warehouse.raw("users"))


def load_tag_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw tags table loaded from the run date's snapshot."""
    star = Star(spark, source_dir)
    warehouse = _warehouse(spark, "load-tags")
    landing.export_snapshot(star.source("tags"), warehouse.landing("tags"), RUN_DATE)
    loaded = landing.load_snapshot(spark, warehouse.landing("tags"), RUN_DATE)
    store.write_table(spark, loaded, warehouse.raw("tags"))
    return store.read_table(spark, warehouse.raw("tags"))


def ingest_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the four sources and replace the raw tables; rows per raw table."""
    star = Star(spark, source_dir)
    return refresh.ingest(spark, _sources(star), _warehouse(spark, "ingest"), RUN_DATE)


def build_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest, then rebuild the staging tables; rows per staging table."""
    star = Star(spark, source_dir)
    warehouse = _warehouse(spark, "staging")
    refresh.ingest(spark, _sources(star), warehouse, RUN_DATE)
    return refresh.staging_counts(spark, warehouse)


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest and stage, then rebuild the marts and the bridge; rows per mart."""
    star = Star(spark, source_dir)
    warehouse = _warehouse(spark, "marts")
    refresh.ingest(spark, _sources(star), warehouse, RUN_DATE)
    refresh.build_staging(spark, warehouse)
    return refresh.marts_counts(spark, warehouse)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly refresh for the run date; rows per table written, by layer."""
    star = Star(spark, source_dir)
    return refresh.full_refresh(spark, _sources(star), _warehouse(spark, "refresh"), RUN_DATE)


def refresh_with_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly refresh behind its data tests; one row per test."""
    sources = _sources(Star(spark, source_dir))
    return refresh.refresh_with_tests(spark, sources, _warehouse(spark, "tested"), RUN_DATE)


def build_report_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh, then store the eight report marts; rows per report."""
    warehouse = _warehouse(spark, "reports")
    refresh.full_refresh(spark, _sources(Star(spark, source_dir)), warehouse, RUN_DATE)
    return reports.build_report_marts(spark, warehouse)


def erase_deleted_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase deleted users from a refreshed warehouse that also holds the earlier snapshots."""
    star = Star(spark, source_dir)
    warehouse = _warehouse(spark, "erasure")
    landing.export_dated_snapshots(star.source("user_snapshots"), warehouse.landing("users"))
    refresh.full_refresh(spark, _sources(star), warehouse, RUN_DATE)
    return erasure.erase_deleted_users(spark, warehouse, RUN_DATE)


def maintain_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upkeep after two refreshes and an incremental one; files per table before and after."""
    star = Star(spark, source_dir)
    warehouse = _warehouse(spark, "upkeep")
    for _ in range(2):
        refresh.full_refresh(spark, _sources(star), warehouse, RUN_DATE)
    incremental.refresh_changed_months(
        spark, warehouse.staging("stg_questions"), warehouse.marts("fact_questions"), star.raw_questions
    )
    return refresh.maintain_warehouse(spark, warehouse, timedelta(0))


# Stored layout ---------------------------------------------------------------------
def _store_models(spark: SparkSession, source_dir: str, names: list[str]) -> tuple[refresh.Warehouse, dict]:
    star = Star(spark, source_dir)
    warehouse = _warehouse(spark, "layout")
    layouts = {**staging.LAYOUT, **marts.LAYOUT}
    paths = {}
    for name in names:
        layer = "staging" if name.startswith("stg_") else "marts"
        path = warehouse.table(layer, name)
        spec = layouts[name]
        store.write_table(spark, getattr(star, name), path, store.Layout(spec["monthly"], tuple(spec["cluster"])))
        paths[name] = path
    return warehouse, paths


def _stored_model(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A model stored in its own layout and read back."""
    _, paths = _store_models(spark, source_dir, [name])
    return store.read_table(spark, paths[name])


def write_monthly_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per stored month partition of the five month-partitioned tables."""
    names = ["stg_questions", "stg_answers", "stg_users", "fact_questions", "fact_answers"]
    _, paths = _store_models(spark, source_dir, names)
    return union_all(store.month_counts(spark, paths[n], n) for n in names)


def write_clustered_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files per stored clustered table and whether every file is sorted."""
    names = [
        "stg_questions", "stg_answers", "stg_users", "fact_questions",
        "fact_answers", "dim_users", "dim_tags",
    ]
    _, paths = _store_models(spark, source_dir, names)
    return union_all(store.file_order_report(spark, paths[n], n) for n in names)


SCAN_START = datetime(2014, 3, 1, tzinfo=timezone.utc)
SCAN_END = datetime(2014, 4, 1, tzinfo=timezone.utc)
BUSIEST_ANSWERER = 1009


def scan_time_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions of March 2014 read from the stored fact, one month partition only."""
    _, paths = _store_models(spark, source_dir, ["fact_questions"])
    return store.scan_time_range(spark, paths["fact_questions"], SCAN_START, SCAN_END)


def answers_by_owner(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored answer of the busiest answerer, found through sorted files."""
    _, paths = _store_models(spark, source_dir, ["fact_answers"])
    return store.read_table(spark, paths["fact_answers"]).where(
        F.col("owner_user_id") == F.lit(BUSIEST_ANSWERER)
    )


# Incremental maintenance ----------------------------------------------------------
def _dated_user_snapshots(star: Star) -> list[tuple[str, DataFrame]]:
    history = star.source("user_snapshots")
    dates = [row["snapshot_date"] for row in history.select("snapshot_date").distinct().collect()]
    snapshots = [
        (str(d), history.where(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date"))
        for d in dates
    ]
    return snapshots + [(RUN_DATE, star.source("users"))]


def upsert_dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """User dimension merged from the dated snapshots, oldest first, deleted users kept."""
    star = Star(spark, source_dir)
    path = _warehouse(spark, "dim-users").marts("dim_users_merged")
    incremental.upsert_dim_users(spark, path, _dated_user_snapshots(star))
    return store.read_table(spark, path)


def user_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users added, removed or changed from the 2023-01-01 snapshot to the current one."""
    star = Star(spark, source_dir)
    history = star.source("user_snapshots")
    old = history.where(F.col("snapshot_date") == F.lit(PREVIOUS_SNAPSHOT).cast("date"))
    return incremental.user_snapshot_changes(old.drop("snapshot_date"), star.source("users"))


def dim_users_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slowly changing user dimension over the dated snapshots and the current one."""
    star = Star(spark, source_dir)
    current = star.source("users").withColumn("snapshot_date", F.lit(RUN_DATE).cast("date"))
    return incremental.dim_users_history(star.source("user_snapshots").unionByName(current))


# Streaming ---------------------------------------------------------------------------
def _stream_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    # A glob, so the stream reads the table whether it is one file or a folder.
    path = f"{table_path(source_dir, name)}*"
    return stream_jobs.read_stream(spark, path, schemas.DECLARED[name])


def stream_latest_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging table kept current by a stream of raw question rows."""
    Star(spark, source_dir)
    root = new_run_dir(spark, "stream-latest-questions")
    source = _stream_source(spark, source_dir, "posts_questions")
    stream_jobs.stream_latest_questions(spark, source, f"{root}/stg_questions", f"{root}/_checkpoint")
    return store.read_table(spark, f"{root}/stg_questions")


def stream_fact_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer fact appended exactly once from a stream of raw answer rows."""
    Star(spark, source_dir)
    root = new_run_dir(spark, "stream-fact-answers")
    source = _stream_source(spark, source_dir, "posts_answers")
    stream_jobs.stream_fact_answers(source, f"{root}/fact_answers", f"{root}/_checkpoint")
    return stream_jobs.read_fact_answers_sink(spark, f"{root}/fact_answers")


def stream_first_answer_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per question, answers received and the first answer, from the answer stream."""
    Star(spark, source_dir)
    root = new_run_dir(spark, "stream-first-answer")
    source = _stream_source(spark, source_dir, "posts_answers")
    stream_jobs.stream_first_answer_time(spark, source, f"{root}/first_answers", f"{root}/_checkpoint")
    return stream_jobs.read_first_answer_table(spark, f"{root}/first_answers")


def stream_questions_per_tag_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Questions per tag and month, kept current from the question stream."""
    star = Star(spark, source_dir)
    root = new_run_dir(spark, "stream-tag-month")
    source = _stream_source(spark, source_dir, "posts_questions")
    stream_jobs.stream_questions_per_tag_month(
        spark, source, star.dim_tags, f"{root}/stg_questions", f"{root}/counts", f"{root}/_checkpoint"
    )
    return stream_jobs.read_counts_table(spark, f"{root}/counts")


def stream_user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Answer sessions per user (gaps over 30 minutes) from the answer stream."""
    Star(spark, source_dir)
    root = new_run_dir(spark, "stream-sessions")
    source = _stream_source(spark, source_dir, "posts_answers")
    stream_jobs.stream_user_sessions(spark, source, f"{root}/sessions", f"{root}/_checkpoint")
    return store.read_table(spark, f"{root}/sessions")


# Approximate aggregates ----------------------------------------------------------------
def approx_active_users_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active users per month, within 5%."""
    star = Star(spark, source_dir)
    return approx.approx_active_users_per_month(star.fact_questions, star.fact_answers)


def approx_response_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated quantiles of hours to first answer per creation year."""
    return approx.approx_response_time_quantiles(answer_response_times(spark, source_dir))


def approx_heavy_hitter_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tags carrying at least one percent of all bridge rows."""
    return approx.approx_heavy_hitter_tags(Star(spark, source_dir).bridge_question_tags)


# Graphs ------------------------------------------------------------------------------------
def answerer_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of users over who answers whose questions."""
    star = Star(spark, source_dir)
    return graph.answerer_rank(star.fact_questions, star.fact_answers)


def user_interaction_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected communities of users who answer each other's questions."""
    star = Star(spark, source_dir)
    return graph.user_interaction_components(star.fact_questions, star.fact_answers)


# Similarity ------------------------------------------------------------------------------
def near_duplicate_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of staged questions whose titles are near copies (Jaccard at least 0.7)."""
    return similarity.near_duplicate_questions(Star(spark, source_dir).stg_questions)


# Learning ----------------------------------------------------------------------------------
def predict_accepted_answer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of an accepted answer for 2021-2022 questions, learned from older ones."""
    star = Star(spark, source_dir)
    return learning.predict_accepted_answer(star.fact_questions, star.stg_questions)


def predict_question_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three suggested tags for each 2021-2022 question, learned from older questions."""
    star = Star(spark, source_dir)
    return learning.predict_question_tags(star.stg_questions, star.tagged_questions)


def question_topic_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topic of every staged question from the words of its title and body."""
    return learning.question_topic_clusters(Star(spark, source_dir).stg_questions)


def recommend_answerers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten likely answerers for each 2021-2022 question, learned from older answers."""
    star = Star(spark, source_dir)
    return answerers.recommend_answerers(star.fact_questions, star.fact_answers, star.bridge_question_tags)


# Search and history of texts ---------------------------------------------------------
def question_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten questions from before 2022 that best match each title asked in 2022."""
    questions = Star(spark, source_dir).stg_questions
    older = questions.where(F.col("creation_date") < utc_instant("2022-01-01"))
    newer = questions.where(F.col("creation_date") >= utc_instant("2022-01-01"))
    index = search.build_index(older.select("id", search.question_text().alias("text")))
    return search.search(index, newer.select(F.col("id").alias("question_id"), F.col("title").alias("text")))


def question_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that each new version of a question removed and added."""
    return revisions.question_revisions(Star(spark, source_dir).raw_questions)
