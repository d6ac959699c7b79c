"""The monthly refresh: land the sources, replace the raw layer, rebuild the
staging tables and the marts, and publish the question-tag bridge view.

A warehouse is one root folder::

    landing/<source>/year=YYYY | snapshot_date=YYYY-MM-DD
    raw/<source>, staging/<stg_*>, marts/<table>    versioned tables (sources.store)
    reports/<table>                                 report marts (plans.reports)
    quarantine/dropped_by_year_filter               post rows the export leaves out
    quarantine/extra_columns                        landed columns that are not declared
    _runs/                                          step log of the refreshes

Each step reads only what the step before it stored. Every table replacement
commits a complete new version, so a refresh that stops part-way leaves each
table with either its previous or its new content. ``resume_refresh`` reruns
the step that failed and all later ones; rerunning everything is equally
safe, because each step replaces and never appends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qastar.plans import checks, marts, staging
from qastar.session import configure
from qastar.sources import landing, store, upkeep
from qastar.sources.store import Layout

POST_SOURCES = ("posts_questions", "posts_answers")
SNAPSHOT_SOURCES = ("users", "tags")
SOURCES = POST_SOURCES + SNAPSHOT_SOURCES
DEFAULT_YEARS = tuple(range(staging.FIRST_YEAR, staging.LAST_YEAR + 1))

STEPS = ("land", "load", "staging", "marts")

STAGING_TABLES = ("stg_questions", "stg_answers", "stg_users", "stg_tags")
MART_TABLES = ("fact_questions", "fact_answers", "dim_users", "dim_tags")
BRIDGE = "bridge_question_tags"

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("ds", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)

LAYERED_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


class Warehouse:
    """Paths of one warehouse root."""

    def __init__(self, root: str) -> None:
        self.root = root.rstrip("/")

    def landing(self, source: str) -> str:
        return f"{self.root}/landing/{source}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def raw(self, name: str) -> str:
        return self.table("raw", name)

    def staging(self, name: str) -> str:
        return self.table("staging", name)

    def marts(self, name: str) -> str:
        return self.table("marts", name)

    def reports(self, name: str) -> str:
        return self.table("reports", name)

    @property
    def quarantine(self) -> str:
        return self.table("quarantine", "dropped_by_year_filter")

    @property
    def extra_columns(self) -> str:
        return self.table("quarantine", "extra_columns")

    @property
    def run_log(self) -> str:
        return f"{self.root}/_runs"


def _layout(spec: Mapping) -> Layout:
    return Layout(spec["monthly"], tuple(spec["cluster"]))


# Steps ----------------------------------------------------------------------
def land_sources(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    ds: date | str,
    years: Sequence[int] = DEFAULT_YEARS,
) -> None:
    """Export both post tables by year and both snapshots under ``ds``.

    The post rows the yearly export leaves out are stored in the quarantine
    table with the reason, instead of vanishing silently.
    """
    for name in POST_SOURCES:
        landing.export_by_year(sources[name], warehouse.landing(name), years)
    for name in SNAPSHOT_SOURCES:
        landing.export_snapshot(sources[name], warehouse.landing(name), ds)
    dropped = checks.dropped_by_year_filter(sources, min(years), max(years))
    store.write_table(spark, dropped, warehouse.quarantine)


def load_raw(
    spark: SparkSession,
    warehouse: Warehouse,
    ds: date | str,
    years: Sequence[int] = DEFAULT_YEARS,
) -> dict[str, store.Commit]:
    """Replace the four raw tables from exactly the landed slices.

    The schema of every slice is checked before any table is replaced: a
    missing slice, or a declared column that is missing or of another type in
    any slice, fails the step and leaves all raw tables as they were. Columns
    that are not declared are listed in the ``extra_columns`` table.
    """
    slices = {
        name: landing.slice_schemas(spark, warehouse.landing(name), years) for name in POST_SOURCES
    }
    frames = {
        name: landing.load_years(spark, warehouse.landing(name), years, slices[name])
        for name in POST_SOURCES
    }
    for name in SNAPSHOT_SOURCES:
        frames[name] = landing.load_snapshot(spark, warehouse.landing(name), ds)
        slices[name] = {ds: frames[name].schema}
    extra = [row for name in SOURCES for row in checks.check_slices(name, slices[name])]
    store.write_table(
        spark, spark.createDataFrame(extra, checks.SLICE_REPORT).coalesce(1), warehouse.extra_columns
    )
    written = store.prepare_tables({warehouse.raw(name): (frames[name], Layout()) for name in SOURCES})
    store.commit_tables(spark, list(written.values()))
    return {name: written[warehouse.raw(name)] for name in SOURCES}


def prepare_staging(spark: SparkSession, warehouse: Warehouse) -> dict[str, store.Commit]:
    """New staging tables from the stored raw layer, written but not live yet."""
    raw = {name: store.read_table(spark, warehouse.raw(name)) for name in SOURCES}
    models = {
        "stg_questions": staging.stg_questions(raw["posts_questions"]),
        "stg_answers": staging.stg_answers(raw["posts_answers"]),
        "stg_users": staging.stg_users(raw["users"]),
        "stg_tags": staging.stg_tags(raw["tags"]),
    }
    return _prepare(models, warehouse.staging, staging.LAYOUT)


def _prepare(models: Mapping[str, DataFrame], path_of, layouts: Mapping) -> dict[str, store.Commit]:
    tables = {path_of(name): (df, _layout(layouts[name])) for name, df in models.items()}
    written = store.prepare_tables(tables)
    return {name: written[path_of(name)] for name in models}


def build_staging(spark: SparkSession, warehouse: Warehouse) -> dict[str, store.Commit]:
    """Rebuild the staging tables from the stored raw layer; all go live together."""
    commits = prepare_staging(spark, warehouse)
    store.commit_tables(spark, list(commits.values()))
    return commits


def bridge_view(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The question-tag bridge as a view over stored ``stg_questions`` and ``dim_tags``."""
    return marts.bridge_question_tags(
        store.read_table(spark, warehouse.staging("stg_questions")),
        store.read_table(spark, warehouse.marts("dim_tags")),
    )


def prepare_marts(
    spark: SparkSession, warehouse: Warehouse, stg: Mapping[str, DataFrame]
) -> dict[str, store.Commit]:
    """New facts and dimensions from staging tables, written but not live yet."""
    models = {
        "fact_questions": marts.fact_questions(stg["stg_questions"]),
        "fact_answers": marts.fact_answers(stg["stg_answers"]),
        "dim_users": marts.dim_users(stg["stg_users"]),
        "dim_tags": marts.dim_tags(stg["stg_tags"]),
    }
    return _prepare(models, warehouse.marts, marts.LAYOUT)


def build_marts(spark: SparkSession, warehouse: Warehouse) -> dict[str, store.Commit]:
    """Rebuild facts and dimensions from stored staging; publish the bridge view."""
    stg = {name: store.read_table(spark, warehouse.staging(name)) for name in STAGING_TABLES}
    commits = prepare_marts(spark, warehouse, stg)
    store.commit_tables(spark, list(commits.values()))
    register_views(spark, warehouse)
    return commits


def register_views(spark: SparkSession, warehouse: Warehouse) -> None:
    """Expose the current marts and the bridge as session views for SQL users."""
    for name in MART_TABLES:
        store.read_table(spark, warehouse.marts(name)).createOrReplaceTempView(name)
    bridge_view(spark, warehouse).createOrReplaceTempView(BRIDGE)


# Run log ----------------------------------------------------------------------
def _log(spark: SparkSession, warehouse: Warehouse, ds: date | str, step: str) -> None:
    row = spark.createDataFrame([(str(ds), step, datetime.now(timezone.utc))], RUN_LOG_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(warehouse.run_log)


def _steps_done_since_start(spark: SparkSession, warehouse: Warehouse, ds: date | str) -> list[str]:
    """Steps of the newest run, if it is one for ``ds``.

    Any later run has replaced tables that the steps of ``ds`` had stored, so
    then none of them counts.
    """
    try:
        log = spark.read.schema(RUN_LOG_SCHEMA).parquet(warehouse.run_log)
        entries = log.orderBy("logged_at").collect()
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return []
        raise
    done: list[str] = []
    for entry in entries:
        if entry["step"] == "start" or entry["ds"] != str(ds):
            done = []
        else:
            done.append(entry["step"])
    return done


# Jobs ---------------------------------------------------------------------------
def _commit_counts(commits: Mapping[str, store.Commit]) -> list[tuple[str, int]]:
    return [(name, commit.row_count) for name, commit in commits.items()]


def ingest(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    ds: date | str,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Land the four sources, then replace the raw tables from exactly those files."""
    configure(spark)
    _log(spark, warehouse, ds, "start")
    land_sources(spark, sources, warehouse, ds, years)
    commits = load_raw(spark, warehouse, ds, years)
    return spark.createDataFrame(_commit_counts(commits), COUNTS_SCHEMA)


def staging_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    configure(spark)
    return spark.createDataFrame(_commit_counts(build_staging(spark, warehouse)), COUNTS_SCHEMA)


def marts_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    configure(spark)
    commits = build_marts(spark, warehouse)
    rows = _commit_counts(commits) + [(BRIDGE, bridge_view(spark, warehouse).count())]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


def current_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """(layer, table_name, row_count) of every table a refresh writes."""
    rows = []
    for layer, names in (("raw", SOURCES), ("staging", STAGING_TABLES), ("marts", MART_TABLES)):
        for name in names:
            commit = store.latest_commit(spark, warehouse.table(layer, name))
            rows.append((layer, name, commit.row_count))
    rows.append(("marts", BRIDGE, bridge_view(spark, warehouse).count()))
    return spark.createDataFrame(rows, LAYERED_COUNTS_SCHEMA)


def _run_steps(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    ds: date | str,
    years: Sequence[int],
    steps: Sequence[str],
) -> None:
    for step in steps:
        if step == "land":
            land_sources(spark, sources, warehouse, ds, years)
        elif step == "load":
            load_raw(spark, warehouse, ds, years)
        elif step == "staging":
            build_staging(spark, warehouse)
        elif step == "marts":
            build_marts(spark, warehouse)
        _log(spark, warehouse, ds, step)


def full_refresh(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    ds: date | str,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Ingest, rebuild staging, rebuild marts; a failed step stops the later ones."""
    configure(spark)
    _log(spark, warehouse, ds, "start")
    _run_steps(spark, sources, warehouse, ds, years, STEPS)
    return current_counts(spark, warehouse)


def refresh_with_tests(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    ds: date | str,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """A refresh whose new tables go live only if no blocking test fails.

    New staging tables and marts are written beside the current ones. If a
    blocking test fails on the staging tables, they are removed, no mart is
    built, and readers keep all earlier tables. Returns every test's result.
    """
    configure(spark)
    _log(spark, warehouse, ds, "start")
    _run_steps(spark, sources, warehouse, ds, years, ("land", "load"))
    prepared = prepare_staging(spark, warehouse)
    stg = {name: store.read_version(spark, commit) for name, commit in prepared.items()}
    # One row a test.
    results = checks.staging_tests(stg).collect()
    if any(row["blocking"] and not row["passed"] for row in results):
        for commit in prepared.values():
            upkeep.discard(spark, commit)
        # Resuming must not publish what was blocked.
        _log(spark, warehouse, ds, "start")
    else:
        written = prepare_marts(spark, warehouse, stg)
        store.commit_tables(spark, [*prepared.values(), *written.values()])
        register_views(spark, warehouse)
        for step in ("staging", "marts"):
            _log(spark, warehouse, ds, step)
    return spark.createDataFrame(results, checks.TEST_RESULTS)


def resume_refresh(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    ds: date | str,
    years: Sequence[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Finish an interrupted refresh of ``ds``: rerun the failed step and all later ones.

    Steps are taken from the run log since the last start. If that was not for
    ``ds``, or no run was started, this is a full refresh.
    """
    configure(spark)
    done = _steps_done_since_start(spark, warehouse, ds)
    if not done:
        _log(spark, warehouse, ds, "start")
    remaining = [step for step in STEPS if step not in done]
    _run_steps(spark, sources, warehouse, ds, years, remaining)
    return current_counts(spark, warehouse)


def maintain_warehouse(
    spark: SparkSession,
    warehouse: Warehouse,
    older_than: timedelta,
    file_bytes: int = upkeep.FILE_BYTES,
) -> DataFrame:
    """Merge small data files of all tables and remove files that no table uses.

    Nothing is removed before it was unused for ``older_than``, nor are files
    that other processes have written. Every table keeps its rows. Returns
    (layer, table_name, row_count, files_before, files) of each table.
    """
    configure(spark)
    tables = [
        (layer, name, warehouse.table(layer, name))
        for layer, names in (("raw", SOURCES), ("staging", STAGING_TABLES), ("marts", MART_TABLES))
        for name in names
    ]
    count = lambda path: sum(files for _, files, _ in upkeep.current_files(spark, path))
    before = {path: count(path) for _, _, path in tables}
    merged = {}
    for _, _, path in tables:
        old = store.latest_commit(spark, path)
        if upkeep.merge_files(spark, path, file_bytes):
            merged[old.version] = store.latest_commit(spark, path).version
    commits = [store.latest_commit(spark, path) for _, _, path in tables]
    # A table that names a merged version as its source names the merged one, which holds the same rows.
    moved = [replace(c, built_from=merged[c.built_from]) for c in commits if c.built_from in merged]
    store.commit_tables(spark, moved)
    keep = {merged.get(c.built_from, c.built_from) for c in commits}
    rows = []
    for (layer, name, path), commit in zip(tables, commits):
        upkeep.remove_unused(spark, path, older_than, keep)
        rows.append((layer, name, commit.row_count, before[path], count(path)))
    register_views(spark, warehouse)
    return spark.createDataFrame(
        rows, "layer string, table_name string, row_count long, files_before long, files long"
    )
