"""Exact medians per group by rank selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qastar.session import stored


def with_median(summary: DataFrame, rows: DataFrame, groups: Sequence[str], value: str, out: str) -> DataFrame:
    """Adds to ``summary``, one row per group, the median of ``value`` over the group's ``rows``.

    The median is the middle value, or the mean of the two middle ones; NULL
    values do not count, and a group without others gets NULL. Equal values are
    counted first and then dealt to ranges of group and value. Row counts of the
    ranges tell which of them holds the middle, and only there are values
    numbered, so a group of any size is spread over tasks and none is held in
    memory.
    """
    # As one struct, so that NULL keys match each other in the joins.
    key = F.struct(*groups).alias("group")
    counted = rows.where(F.col(value).isNotNull()).groupBy(
        key, F.col(value).cast("double").alias("value")
    ).agg(F.count(F.lit(1)).alias("n"))
    ranged = stored(
        counted.repartitionByRange("group", "value").withColumn("part", F.spark_partition_id()),
        "median-ranges",
    )
    # One row per range and group from here to ``middle``.
    by_part = Window.partitionBy("group").orderBy("part")
    sizes = ranged.groupBy("group", "part").agg(F.sum("n").alias("size")).select(
        "group", "part", "size",
        (F.sum("size").over(by_part) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy("group")).alias("total"),
    )
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = sizes.where((F.col("before") < high) & (F.col("before") + F.col("size") >= low))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("group", "part").orderBy("value"))
    medians = (
        ranged.join(middle, ["group", "part"])
        .withColumn("upto", upto)
        .where((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high))
        .groupBy("group")
        .agg(((F.min("value") + F.max("value")) / 2).alias(out))
    )
    joined = summary.withColumn("group", key).join(medians, "group", "left")
    return joined.select(*summary.columns, out)
