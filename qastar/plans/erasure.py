"""Erasing users who were deleted from the site from everything a warehouse stores.

Deleted users lose their rows in the landed snapshots, and posts lose their ids
and names, but no post goes. Only years, months and snapshots that name such a
user are rewritten. Snapshots come last: they tell who was deleted, so a run
that stops part-way can be repeated.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qastar.functions import utc_year
from qastar.operators import checked_broadcast
from qastar.operators.core import union_all
from qastar.plans.refresh import DEFAULT_YEARS, POST_SOURCES, Warehouse
from qastar.session import configure, stored
from qastar.sources import landing, store, upkeep
from qastar.sources.store import MONTH

# Columns of a post that name a user, by the user's id.
NAMED_USERS = {
    "owner_user_id": "owner_display_name",
    "last_editor_user_id": "last_editor_display_name",
}
STAGED_POSTS = ("stg_questions", "stg_answers")


def deleted_users(spark: SparkSession, warehouse: Warehouse, ds: date | str) -> DataFrame:
    """(id) of users in any landed snapshot that the one of ``ds`` lacks."""
    path = warehouse.landing("users")
    current = landing.load_snapshot(spark, path, ds).select("id")
    return landing.read_landing(spark, path).select("id").distinct().join(current, "id", "left_anti")


def without_users(posts: DataFrame, deleted: DataFrame, flag: str = "erased") -> DataFrame:
    """``posts`` with the ids and names of deleted owners and editors set to NULL.

    ``flag`` tells whether a row named any. An id changes together with its own
    name only, and columns that the table lacks are passed over.
    """
    gone, columns, found = checked_broadcast(deleted), list(posts.columns), F.lit(False)
    for id_col, name_col in NAMED_USERS.items():
        if id_col not in columns:
            continue
        mark = f"__{id_col}"
        posts = posts.join(gone.select(F.col("id").alias(mark)), F.col(id_col) == F.col(mark), "left")
        found = found | F.col(mark).isNotNull()
        for column in {id_col, name_col} & set(columns):
            posts = posts.withColumn(column, F.when(F.col(mark).isNull(), F.col(column)))
    return posts.select(*columns, found.alias(flag))


def _erase_landed(spark: SparkSession, path: str, deleted: DataFrame) -> None:
    posts = landing.load_years(spark, path, DEFAULT_YEARS)
    clean = without_users(posts, deleted)
    years = [r[0] for r in clean.where("erased").select(utc_year("creation_date")).distinct().collect()]
    if years:
        # Stored first, because the folders that are read are written.
        rows = stored(clean.where(utc_year("creation_date").isin(years)).drop("erased"), "clean-posts")
        landing.export_by_year(rows, path, years)


def _erase_stored(spark: SparkSession, path: str, deleted: DataFrame, built_from: str | None) -> str:
    """Erase in one stored table; the version that is then current."""
    commit = store.latest_commit(spark, path)
    clean = without_users(store.read_stored(spark, commit), deleted)
    if not commit.layout.monthly:
        if not clean.where("erased").isEmpty():
            commit = store.write_table(spark, clean.drop("erased"), path, commit.layout, built_from)
        return commit.version
    months = [r[0] for r in clean.where("erased").select(MONTH).distinct().collect()]
    if months:
        rows = clean.where(store.in_months(F.col(MONTH), months)).drop("erased", MONTH)
        commit = store.replace_months(spark, path, rows, months, built_from)
    return commit.version


def erase_deleted_users(
    spark: SparkSession, warehouse: Warehouse, ds: date | str, older_than: timedelta = timedelta(0)
) -> DataFrame:
    """Erase every user that the snapshot of ``ds`` lacks; the staged posts that changed.

    Files that held the erased values are removed once unused for ``older_than``,
    if this process has written them; the log names those of other runs, which
    the owner of the storage must remove. Running again changes nothing.
    """
    configure(spark)
    deleted = deleted_users(spark, warehouse, ds)
    staged = {name: warehouse.staging(name) for name in STAGED_POSTS}
    changed = stored(
        union_all(
            without_users(store.read_table(spark, path), deleted).where("erased")
            .select(F.lit(name).alias("table_name"), "id").distinct()
            for name, path in staged.items()
        ),
        "changed-posts",
    )
    tables = [warehouse.raw(name) for name in POST_SOURCES]
    for source in POST_SOURCES:
        _erase_landed(spark, warehouse.landing(source), deleted)
        _erase_stored(spark, warehouse.raw(source), deleted, None)
    for name, fact in zip(STAGED_POSTS, ("fact_questions", "fact_answers")):
        # A fact that names the staging version it was built from names the new one.
        old = store.latest_commit(spark, staged[name]).version
        new = _erase_stored(spark, staged[name], deleted, None)
        source = store.latest_commit(spark, warehouse.marts(fact)).built_from
        _erase_stored(spark, warehouse.marts(fact), deleted, new if source == old else source)
        tables += [staged[name], warehouse.marts(fact)]
    _erase_snapshots(spark, warehouse.landing("users"), deleted)
    left = [folder for path in tables for folder in upkeep.remove_unused(spark, path, older_than)]
    if left:
        logging.getLogger(__name__).warning("folders of other runs still hold erased users: %s", left)
    columns = ["table_name", "id", "creation_date"]
    columns += [column for pair in NAMED_USERS.items() for column in pair]
    return union_all(
        store.read_table(spark, path)
        .join(changed.where(F.col("table_name") == name), "id", "left_semi")
        .select(F.lit(name).alias("table_name"), *columns[1:])
        for name, path in staged.items()
    )


def _erase_snapshots(spark: SparkSession, path: str, deleted: DataFrame) -> None:
    users = landing.read_landing(spark, path)
    held = users.join(checked_broadcast(deleted), "id", "left_semi")
    dates = [r[0] for r in held.select("snapshot_date").distinct().collect()]
    rows = users.where(F.col("snapshot_date").isin(dates))
    kept = stored(rows.join(checked_broadcast(deleted), "id", "left_anti").select(users.columns), "kept-users")
    for day in dates:
        landing.export_snapshot(kept.where(F.col("snapshot_date") == day).drop("snapshot_date"), path, day)
