"""Tested refresh, report marts, erasure and upkeep of a stored warehouse."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from qastar.plans import erasure, refresh, reports
from qastar.plans.star import Star
from qastar.reference_sql import reference_sql
from qastar.session import new_run_dir
from qastar.sources import landing, store
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_dir

DS = "2023-02-01"
TABLES = [
    ("raw", refresh.SOURCES), ("staging", refresh.STAGING_TABLES), ("marts", refresh.MART_TABLES),
]


def versions(spark, warehouse):
    return {
        (layer, name): store.latest_commit(spark, warehouse.table(layer, name)).version
        for layer, names in TABLES for name in names
    }


@pytest.fixture(scope="module")
def sources(spark):
    star = Star(spark, data_dir("sf0.001"))
    return {name: star.source(name) for name in refresh.SOURCES}


def test_blocked_refresh_keeps_every_table(spark, sources):
    warehouse = refresh.Warehouse(new_run_dir(spark, "test-blocked"))
    first = refresh.refresh_with_tests(spark, sources, warehouse, DS).collect()
    assert len(first) == 14 and all(r.passed or not r.blocking for r in first)
    assert all(r.passed == (r.failing_rows == 0) for r in first)
    before = versions(spark, warehouse)
    repeated = sources["users"].unionByName(sources["users"].limit(2))
    second = refresh.refresh_with_tests(spark, {**sources, "users": repeated}, warehouse, DS).collect()
    failed = [(r.test_name, r.table_name, r.failing_rows) for r in second if r.blocking and not r.passed]
    assert failed == [("unique", "stg_users", 4)]
    after = versions(spark, warehouse)
    assert {k: v for k, v in after.items() if k[0] != "raw"} == {k: v for k, v in before.items() if k[0] != "raw"}
    folders = glob.glob(f"{warehouse.staging('stg_users')}/data/*")
    assert [f.rsplit("/", 1)[1] for f in folders] == [after["staging", "stg_users"]]


def test_report_marts_hold_the_reports(spark, sources):
    warehouse = refresh.Warehouse(new_run_dir(spark, "test-reports"))
    refresh.full_refresh(spark, sources, warehouse, DS)
    for _ in range(2):
        rows = reports.build_report_marts(spark, warehouse).collect()
        assert len(rows) == 8
    for row in rows:
        table = store.read_table(spark, warehouse.reports(row.table_name))
        assert table.count() == row.row_count
        assert_same_rows(table, duckdb_result(data_dir("sf0.001"), reference_sql(row.table_name)))


def user_ids(path):
    """Every user id in the stored files below a folder."""
    found = set()
    for file in glob.glob(f"{path}/**/*.parquet", recursive=True):
        parquet = pq.ParquetFile(file)
        names = {"owner_user_id", "last_editor_user_id"} & set(parquet.schema_arrow.names)
        if "/landing/users/" in file:
            names = {"id"}
        for name in names:
            found |= set(parquet.read([name])[name].to_pylist())
    return found


def test_erased_users_are_in_no_file(spark, sources):
    answers = sources["posts_answers"]
    busy = [r[0] for r in answers.where("owner_user_id > 0").groupBy("owner_user_id").count()
            .orderBy(F.desc("count"), "owner_user_id").limit(3).collect()]
    users = sources["users"]
    left = users.where(~F.col("id").isin(busy))
    assert left.count() < users.count()
    warehouse = refresh.Warehouse(new_run_dir(spark, "test-erasure"))
    landing.export_snapshot(users, warehouse.landing("users"), "2022-12-01")
    landing.export_snapshot(users.where(F.col("id").isin(busy)), warehouse.landing("users"), "2023-01-01")
    counts = refresh.full_refresh(spark, {**sources, "users": left}, warehouse, DS).collect()
    gone = {r[0] for r in users.where(F.col("id").isin(busy)).select("id").collect()}
    named = F.col("owner_user_id").isin(list(gone)) | F.col("last_editor_user_id").isin(list(gone))
    expected = {
        name: store.read_table(spark, warehouse.staging(name)).where(F.coalesce(named, F.lit(False))).count()
        for name in erasure.STAGED_POSTS
    }
    assert user_ids(warehouse.root) & gone == gone
    changed = erasure.erase_deleted_users(spark, warehouse, DS).toPandas()
    assert changed["table_name"].value_counts().to_dict() == {k: n for k, n in expected.items() if n}
    assert not set(changed["owner_user_id"].dropna()) & gone
    assert not user_ids(warehouse.root) & gone
    assert refresh.current_counts(spark, warehouse).collect() == counts
    # An owner's name stays where only the editor was deleted, and the other way round.
    before = Star(spark, data_dir("sf0.001")).stg_questions.select("id", "owner_user_id", "owner_display_name")
    after = store.read_table(spark, warehouse.staging("stg_questions")).select(before.columns)
    kept = lambda df: {tuple(r) for r in df.collect() if r.owner_user_id not in gone and r.owner_user_id}
    assert kept(before) == kept(after)
    live = versions(spark, warehouse)
    assert erasure.erase_deleted_users(spark, warehouse, DS).count() == 0
    assert versions(spark, warehouse) == live
