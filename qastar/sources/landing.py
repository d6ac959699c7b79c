"""The landing area: year-sliced post exports and dated snapshots, and the
loads that read exactly the requested slices back."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qastar.functions import in_years, utc_year
from qastar.sources.store import COMPRESSION


# Year directories whose schemas are read at the same time.
PARALLEL_READS = 8


class MissingSliceError(FileNotFoundError):
    """A requested year slice or snapshot was never landed."""


def year_dir(path: str, year: int) -> str:
    return f"{path.rstrip('/')}/year={year}"


def snapshot_dir(path: str, ds: date | str) -> str:
    return f"{path.rstrip('/')}/snapshot_date={ds}"


def export_by_year(
    df: DataFrame, path: str, years: Sequence[int], ts_col: str = "creation_date"
) -> None:
    """Write every row whose UTC ``ts_col`` year is requested to ``year=YYYY``.

    One job writes all years; dynamic partition overwrite replaces the
    directories of the years that have rows and leaves every other year
    directory alone. Rows are rebalanced by year, so the number of files follows
    the size of a year and not the number of tasks. A requested year without
    rows is then overwritten with a readable zero-row file, so its old rows are
    gone and the load still finds it. Rows with NULL or other years are written
    nowhere.
    """
    years = sorted(set(years))
    selected = df.where(
        in_years(ts_col, years[0], years[-1]) & utc_year(ts_col).isin(years)
    ).withColumn("year", utc_year(ts_col))
    rows = Observation()
    (
        selected.hint("rebalance", "year")
        .observe(rows, *[F.count_if(F.col("year") == y).alias(str(y)) for y in years])
        .write.mode("overwrite")
        .option("compression", COMPRESSION)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )
    counts, empty = rows.get, df.limit(0)
    for year in years:
        if not counts.get(str(year)):
            empty.write.mode("overwrite").parquet(year_dir(path, year))


def export_snapshot(df: DataFrame, path: str, ds: date | str) -> None:
    """Write the whole table, unfiltered, under ``snapshot_date=ds``.

    Only that date's directory is replaced; other dates stay as they were.
    """
    df.write.mode("overwrite").parquet(snapshot_dir(path, ds))


def export_dated_snapshots(df: DataFrame, path: str, date_col: str = "snapshot_date") -> None:
    """Land several dated snapshots at once, one ``snapshot_date=`` directory each.

    Only the dates present in ``df`` are replaced.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def _read_existing(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    try:
        return spark.read.parquet(*paths)
    except Exception as error:
        text = str(error)
        if "PATH_NOT_FOUND" in text or "does not exist" in text:
            raise MissingSliceError(text.splitlines()[0]) from error
        raise


def slice_schemas(spark: SparkSession, path: str, years: Sequence[int]) -> dict[int, T.StructType]:
    """The schema of each requested year directory; a missing one raises ``MissingSliceError``."""
    years = sorted(set(years))
    with ThreadPoolExecutor(PARALLEL_READS) as pool:
        schemas = pool.map(lambda y: _read_existing(spark, [year_dir(path, y)]).schema, years)
        return dict(zip(years, schemas))


def load_years(
    spark: SparkSession,
    path: str,
    years: Sequence[int],
    schemas: Mapping[int, T.StructType] | None = None,
) -> DataFrame:
    """Exactly the requested year directories as one table.

    Leaf directories are read directly, so no ``year`` column is added, other
    year directories (a stray ``year=2030``) are never listed, duplicates stay,
    and a requested year that was never landed raises ``MissingSliceError``. A
    column that only some years have is NULL in the others; ``checks.check_slices``
    tells beforehand whether a declared one is missing. ``schemas`` are those of
    ``slice_schemas``, if they are known already.
    """
    schemas = schemas or slice_schemas(spark, path, years)
    fields = {field.name: field for schema in schemas.values() for field in schema.fields}
    return spark.read.schema(T.StructType(list(fields.values()))).parquet(
        *[year_dir(path, y) for y in schemas]
    )


def load_snapshot(spark: SparkSession, path: str, ds: date | str) -> DataFrame:
    """The snapshot of one run date only, without a ``snapshot_date`` column."""
    return _read_existing(spark, [snapshot_dir(path, ds)])


def read_landing(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A whole landing area with its partition column (``year`` or ``snapshot_date``)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_snapshot_with_date(
    spark: SparkSession, path: str, ds: date | str, data_schema: T.StructType
) -> DataFrame:
    """One snapshot directory read back with its ``snapshot_date`` column."""
    schema = T.StructType(data_schema.fields + [T.StructField("snapshot_date", T.DateType())])
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(snapshot_dir(path, ds))
        .where(F.col("snapshot_date") == F.lit(str(ds)).cast("date"))
    )
