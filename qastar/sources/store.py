"""Versioned table storage on any file system Spark can write to.

Tables lie side by side in the folder of their layer::

    <layer>/<table>/data/<version>/...  Parquet files of one version
    <layer>/_commits/<commit>/          one row per table version that went live

A write fills a new folder first and only then adds a commit, so readers always
see the last committed version whole: a job that fails part-way leaves the
previous version current and its own partial folder unreferenced. One commit is
one file, so several tables of a layer that share it go live in the same moment.
Rewriting some months writes only those; the commit row then names the older
folders too, each with the months that newer ones have replaced. Versions sort
by creation time, and a reader takes the newest committed one.

Files that no current version uses stay until ``upkeep.remove_unused`` is called.

Month-partitioned tables carry a ``creation_month`` partition column (first
day of the UTC month of ``creation_date``); readers drop it. Clustered tables
are range-partitioned and sorted by their cluster columns, with the month
first, so every file is sorted and Parquet min/max statistics let key lookups
skip row groups.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qastar.functions import in_range, utc_month

MONTH = "creation_month"

# Tables are mostly text, which this codec stores in far fewer bytes than the default one.
COMPRESSION = "zstd"

# Tables written at the same time.
PARALLEL_WRITES = 4

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("monthly", T.BooleanType()),
        T.StructField("cluster", T.ArrayType(T.StringType())),
        T.StructField("built_from", T.StringType()),
        T.StructField(
            "folders",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("version", T.StringType()),
                        T.StructField("replaced", T.ArrayType(T.DateType())),
                    ]
                )
            ),
        ),
    ]
)


# Files that each month may have; the key None stands for the NULL month, or for a
# whole table that is not partitioned.
Pieces = Mapping[date | None, int]


@dataclass(frozen=True)
class Layout:
    """How a table is stored: month partitions and the columns files are sorted by."""

    monthly: bool = False
    cluster: Sequence[str] = field(default_factory=tuple)


@dataclass(frozen=True)
class Commit:
    path: str
    version: str
    row_count: int
    schema: T.StructType
    layout: Layout
    # The version of another table that this one was computed from, if recorded.
    built_from: str | None = None
    # (version, months that newer folders replace) of every folder with live rows.
    folders: tuple[tuple[str, tuple[date | None, ...]], ...] = ()

    @property
    def data_path(self) -> str:
        return self.folder_path(self.version)

    def folder_path(self, version: str) -> str:
        return f"{self.path}/data/{version}"


# Version folders that this process has written, whether or not they went live.
written_here: set[str] = set()


class TableMissingError(LookupError):
    """No committed version of a table exists yet."""


_STAMP = "%Y%m%dT%H%M%S%f"


def _new_version() -> str:
    return f"{datetime.now(timezone.utc).strftime(_STAMP)}-{uuid.uuid4().hex[:8]}"


def begun_at(version: str) -> datetime:
    """When the write of a version began."""
    return datetime.strptime(version.split("-")[0], _STAMP).replace(tzinfo=timezone.utc)


def laid_out(df: DataFrame, layout: Layout, pieces: Pieces | None = None) -> DataFrame:
    """Add the month column, and deal and sort rows for the layout.

    Rows are dealt by ranges of month and cluster columns; with ``pieces``, so
    that each month ends up in no more files than it says.
    """
    keys = list(layout.cluster)
    if layout.monthly:
        df = df.withColumn(MONTH, utc_month("creation_date"))
        keys = [MONTH] + keys
    if pieces:
        df = _dealt(df, layout, pieces)
    elif keys:
        df = df.repartitionByRange(*keys)
    return df.sortWithinPartitions(*keys) if keys else df


def _dealt(df: DataFrame, layout: Layout, pieces: Pieces) -> DataFrame:
    """Rows dealt by month and, in months of several pieces, by ranges of the first cluster column."""
    most, month = max(pieces.values()), F.col(MONTH) if layout.monthly else F.lit(None).cast("date")
    if not layout.monthly and not layout.cluster:
        # Rows without an order stay where they were read; only tasks are joined.
        return df.coalesce(most)
    if most == 1:
        return df.repartition(month) if layout.monthly else df.repartition(1)
    key = F.col(layout.cluster[0])
    # One row a month.
    table = df.sparkSession.createDataFrame(list(pieces.items()), "__month date, __pieces int")
    steps = [i / most for i in range(1, most)]
    bounds = df.groupBy(month.alias("__of")).agg(F.approx_percentile(key, steps).alias("__bounds"))
    table = table.join(bounds, F.col("__month").eqNullSafe(F.col("__of")))
    place = F.size(F.filter("__bounds", lambda bound: bound <= key))
    piece = F.coalesce(F.floor(F.greatest(place, F.lit(0)) * F.col("__pieces") / most), F.lit(0))
    dealt = df.join(F.broadcast(table), month.eqNullSafe(F.col("__month")), "left")
    # Ranges balance the tasks and never split a piece.
    return dealt.repartitionByRange(sum(pieces.values()), month, piece).select(df.columns)


def write_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    layout: Layout = Layout(),
    built_from: str | None = None,
    pieces: Pieces | None = None,
) -> Commit:
    """Store ``df`` as a new full version of the table at ``path`` and commit it.

    A table without rows is stored like any other.
    """
    commit = prepare_table(df, path, layout, built_from, pieces)
    commit_tables(spark, [commit])
    return commit


def prepare_table(
    df: DataFrame,
    path: str,
    layout: Layout = Layout(),
    built_from: str | None = None,
    pieces: Pieces | None = None,
) -> Commit:
    """Write a full version of a table that readers do not see before ``commit_tables``."""
    version = _new_version()
    commit = Commit(
        path, version, 0, T.StructType(df.schema.fields), layout, built_from, ((version, ()),)
    )
    return replace(commit, row_count=_write_folder(df, commit, pieces))


def prepare_tables(tables: Mapping[str, tuple[DataFrame, Layout]]) -> dict[str, Commit]:
    """``prepare_table`` for several tables by path, written side by side."""
    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        running = {path: pool.submit(prepare_table, df, path, layout) for path, (df, layout) in tables.items()}
    return {path: job.result() for path, job in running.items()}


def _write_folder(df: DataFrame, commit: Commit, pieces: Pieces | None = None) -> int:
    """Write ``df`` to the commit's own folder; the number of rows written."""
    rows = Observation()
    writer = laid_out(df, commit.layout, pieces).observe(rows, F.count(F.lit(1)).alias("n")).write
    writer = writer.option("compression", COMPRESSION)
    if commit.layout.monthly:
        writer = writer.partitionBy(MONTH)
    written_here.add(commit.data_path)
    writer.mode("errorifexists").parquet(commit.data_path)
    return rows.get.get("n", 0)


def commit_tables(spark: SparkSession, commits: Sequence[Commit]) -> None:
    """Make prepared versions current; those of one layer all in the same moment."""
    layers: dict[str, list[tuple]] = {}
    now = datetime.now(timezone.utc)
    for commit in commits:
        layer, name = _layer_and_name(commit.path)
        layers.setdefault(layer, []).append(
            (
                name,
                commit.version,
                now,
                commit.row_count,
                commit.schema.json(),
                commit.layout.monthly,
                list(commit.layout.cluster),
                commit.built_from,
                [(version, list(replaced)) for version, replaced in commit.folders],
            )
        )
    for layer, rows in layers.items():
        log = spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
        log.write.parquet(f"{layer}/_commits/{_new_version()}")


def _layer_and_name(path: str) -> tuple[str, str]:
    layer, _, name = path.rpartition("/")
    return layer, name


def replace_months(
    spark: SparkSession,
    path: str,
    df: DataFrame,
    months: Sequence[date | None],
    built_from: str | None = None,
    pieces: Pieces | None = None,
) -> Commit:
    """Rewrite only the given month partitions of a month-partitioned table.

    ``df`` holds the complete new rows of those months, none for a month that
    is now empty. They go to a new folder; one commit row then switches readers
    over, so a stop at any point leaves the table as it was. All other months
    keep their files.
    """
    current = latest_commit(spark, path)
    if not current.layout.monthly:
        raise ValueError(f"{path} is not partitioned by month")
    version = _new_version()
    older = [(name, tuple(dict.fromkeys([*replaced, *months]))) for name, replaced in current.folders]
    # A folder whose months are all replaced may be removed, so readers must not look for it.
    older = [(name, replaced) for name, replaced in older
             if not _live_rows(spark, current, name, replaced).isEmpty()]
    commit = replace(
        current, version=version, built_from=built_from, folders=(*older, (version, ()))
    )
    _write_folder(df.select(*current.schema.fieldNames()), commit, pieces)
    commit = replace(commit, row_count=read_stored(spark, commit).count())
    commit_tables(spark, [commit])
    return commit


def latest_commit(spark: SparkSession, path: str) -> Commit:
    """The version of the table at ``path`` that went live last."""
    return _live(spark, path, F.lit(True), 1)[0][1]


def commit_of(spark: SparkSession, path: str, version: str) -> Commit:
    """An earlier committed version of a table."""
    return _live(spark, path, F.col("version") == version, 1)[0][1]


def history(spark: SparkSession, path: str) -> list[tuple[datetime, Commit]]:
    """When each version of a table went live, the current one first."""
    return _live(spark, path, F.lit(True))


def _live(
    spark: SparkSession, path: str, condition: Column, most: int | None = None
) -> list[tuple[datetime, Commit]]:
    layer, name = _layer_and_name(path)
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{layer}/_commits/*")
        newest = log.where((F.col("table_name") == name) & condition).orderBy(
            F.col("committed_at").desc(), F.col("version").desc()
        )
        rows = (newest.limit(most) if most else newest).collect()
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            raise TableMissingError(path) from error
        raise
    if not rows:
        raise TableMissingError(path)
    return [(row["committed_at"].astimezone(timezone.utc), _as_commit(path, row)) for row in rows]


def _as_commit(path: str, row: Row) -> Commit:
    return Commit(
        path,
        row["version"],
        row["row_count"],
        T.StructType.fromJson(json.loads(row["schema_json"])),
        Layout(row["monthly"], tuple(row["cluster"])),
        row["built_from"],
        tuple((folder["version"], tuple(folder["replaced"])) for folder in row["folders"]),
    )


def _stored_schema(commit: Commit) -> T.StructType:
    if not commit.layout.monthly:
        return commit.schema
    return T.StructType(commit.schema.fields + [T.StructField(MONTH, T.DateType())])


def read_stored(spark: SparkSession, commit: Commit) -> DataFrame:
    """All rows of a committed version, with the month column when there is one."""
    parts = [_live_rows(spark, commit, version, replaced) for version, replaced in commit.folders]
    return reduce(DataFrame.unionByName, parts)


def _live_rows(
    spark: SparkSession, commit: Commit, version: str, replaced: Sequence[date | None]
) -> DataFrame:
    """The rows of one version folder, without the months that newer folders replace."""
    folder = commit.folder_path(version)
    part = spark.read.schema(_stored_schema(commit)).option("basePath", folder).parquet(folder)
    return part.where(~in_months(F.col(MONTH), replaced)) if replaced else part


def in_months(month: Column, months: Sequence[date | None]) -> Column:
    """Whether a month is among ``months``, where None stands for the NULL month."""
    known = F.coalesce(month.isin([m for m in months if m is not None]), F.lit(False))
    return known | month.isNull() if None in months else known


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current content of a table, without the storage-only month column."""
    return read_version(spark, latest_commit(spark, path))


def read_version(spark: SparkSession, commit: Commit) -> DataFrame:
    """The content of one version of a table, live or only prepared."""
    df = read_stored(spark, commit)
    return df.drop(MONTH) if commit.layout.monthly else df


def read_months(spark: SparkSession, path: str, months: Sequence[date]) -> DataFrame:
    """The rows of the given month partitions only; other months are never listed."""
    commit = latest_commit(spark, path)
    return read_stored(spark, commit).where(F.col(MONTH).isin(list(months))).drop(MONTH)


def month_bounds(start: datetime, end: datetime) -> tuple[date, date]:
    """First and last month partitions that ``[start, end)`` touches."""
    last = end - timedelta(microseconds=1)
    return date(start.year, start.month, 1), date(last.year, last.month, 1)


def scan_time_range(
    spark: SparkSession, path: str, start: datetime, end: datetime, ts_col: str = "creation_date"
) -> DataFrame:
    """Rows with ``start <= ts_col < end``, reading only the overlapping months.

    The month predicate is on the partition column, so the file listing is
    pruned before any file is opened; the timestamp predicate then reaches
    the Parquet reader for row-group skipping.
    """
    commit = latest_commit(spark, path)
    df = read_stored(spark, commit)
    if commit.layout.monthly:
        first, last = month_bounds(start, end)
        df = df.where(F.col(MONTH).between(F.lit(first), F.lit(last))).drop(MONTH)
    return df.where(in_range(ts_col, start, end))


def month_counts(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Rows per stored month partition of a table (NULL month included)."""
    stored = read_stored(spark, latest_commit(spark, path))
    return stored.groupBy(F.col(MONTH).alias("creation_month")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).select(F.lit(table_name).alias("table_name"), "creation_month", "row_count")


def file_order_report(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Number of data files and whether every file ascends by the cluster columns.

    Every row is compared with the one before it in its file, also where a file
    is read in several splits; NULLs count as smallest, which is how the writer
    sorts them.
    """
    commit = latest_commit(spark, path)
    keys = list(commit.layout.cluster)
    stored = read_stored(spark, commit)
    rows = stored.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("pos"),
        F.struct(*keys).alias("key"),
    )
    in_file = Window.partitionBy("file").orderBy("pos")
    checked = rows.withColumn("previous", F.lag("key").over(in_file)).withColumn(
        "out_of_order", F.col("previous").isNotNull() & (F.col("key") < F.col("previous"))
    )
    return checked.agg(
        F.countDistinct("file").alias("files"),
        (~F.max("out_of_order")).alias("all_files_sorted"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(", ".join(keys)).alias("cluster_columns"),
        F.col("files").cast("long"),
        F.coalesce("all_files_sorted", F.lit(True)).alias("all_files_sorted"),
    )
