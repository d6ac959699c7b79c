"""Landing, loads, stored layouts and the refresh against their reference SQL,
plus the layout and rerun properties SQL cannot state."""

import os

import pytest
from pyspark.sql import functions as F

from qastar import runners
from qastar.plans import checks, refresh
from qastar.session import new_run_dir
from qastar.sources import landing, store
from tests.conftest import data_dir

QUERIES = [
    "export_questions_by_year",
    "export_answers_by_year",
    "export_user_snapshot",
    "export_tag_snapshot",
    "load_raw_questions",
    "load_raw_answers",
    "load_user_snapshot",
    "load_tag_snapshot",
    "ingest_sources",
    "build_staging",
    "build_marts",
    "full_refresh",
    "write_monthly_partitions",
    "scan_time_range",
    "answers_by_owner",
]


def test_clustered_files_are_sorted(spark):
    report = runners.write_clustered_files(spark, data_dir("sf0.001")).toPandas()
    assert len(report) == 7
    assert report["all_files_sorted"].all()
    assert (report["files"] > 0).all()


def test_time_range_scan_prunes_month_partitions(spark):
    df = runners.scan_time_range(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(creation_month" in plan
    assert "creation_month" not in df.columns
    assert "(creation_month" in plan and "2014-03-01" in plan


def test_failed_load_keeps_previous_raw_table(spark):
    source = data_dir("sf0.001")
    star_sources = {
        name: spark.read.parquet(f"{source}/{name}.parquet") for name in refresh.SOURCES
    }
    warehouse = refresh.Warehouse(new_run_dir(spark, "test-failed-load"))
    refresh.ingest(spark, star_sources, warehouse, "2023-02-01")
    before = store.latest_commit(spark, warehouse.raw("posts_questions"))
    # 2030 was never landed, so the load must fail and replace nothing.
    with pytest.raises(landing.MissingSliceError):
        refresh.load_raw(spark, warehouse, "2023-02-01", years=list(refresh.DEFAULT_YEARS) + [2030])
    after = store.latest_commit(spark, warehouse.raw("posts_questions"))
    assert after.version == before.version
    assert store.read_table(spark, warehouse.raw("posts_questions")).count() == before.row_count


def test_rerun_appends_nothing(spark):
    source = data_dir("sf0.001")
    sources = {name: spark.read.parquet(f"{source}/{name}.parquet") for name in refresh.SOURCES}
    warehouse = refresh.Warehouse(new_run_dir(spark, "test-rerun"))
    first = refresh.full_refresh(spark, sources, warehouse, "2023-02-01").collect()
    second = refresh.full_refresh(spark, sources, warehouse, "2023-02-01").collect()
    assert sorted(first) == sorted(second)


def _all_sources(spark):
    source = data_dir("odd")
    return {name: spark.read.parquet(f"{source}/{name}.parquet") for name in refresh.SOURCES}


def test_every_year_slice_is_checked_before_loading(spark):
    warehouse = refresh.Warehouse(new_run_dir(spark, "test-slices"))
    years = [2013, 2014]
    refresh.ingest(spark, _all_sources(spark), warehouse, "2023-02-01", years)
    before = store.latest_commit(spark, warehouse.raw("posts_questions")).version
    path = landing.year_dir(warehouse.landing("posts_questions"), 2014)
    good = store.read_table(spark, warehouse.raw("posts_questions")).where(F.year("creation_date") == 2014)
    for broken, error in (
        (good.drop("tags"), checks.MissingColumnError),
        (good.withColumn("score", F.col("score").cast("string")), checks.ColumnTypeError),
    ):
        broken.write.mode("overwrite").parquet(path)
        with pytest.raises(error):
            refresh.load_raw(spark, warehouse, "2023-02-01", years)
        assert store.latest_commit(spark, warehouse.raw("posts_questions")).version == before
    good.withColumn("mood", F.lit("calm")).write.mode("overwrite").parquet(path)
    refresh.load_raw(spark, warehouse, "2023-02-01", years)
    assert [(r["slice"], r["column_name"]) for r in store.read_table(spark, warehouse.extra_columns).collect()] == [
        ("2014", "mood")
    ]


def test_resume_after_another_date_was_loaded(spark):
    sources, years = _all_sources(spark), [2013, 2014]
    fewer = {**sources, "users": sources["users"].limit(5)}
    warehouse = refresh.Warehouse(new_run_dir(spark, "test-resume"))
    expected = refresh.full_refresh(spark, fewer, warehouse, "2023-02-01", years).collect()
    refresh.ingest(spark, sources, warehouse, "2023-03-01", years)
    resumed = refresh.resume_refresh(spark, fewer, warehouse, "2023-02-01", years).collect()
    assert sorted(resumed) == sorted(expected)
