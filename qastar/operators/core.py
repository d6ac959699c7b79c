"""Core DataFrame operators.

All of them are declarative: they add nodes to the logical plan and leave the
physical strategy to Catalyst. ``latest_per_key`` and ``top_per_group`` are a
ranking window followed by a rank filter, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle, so a hot key is cut down to
``k`` rows per map task before anything moves.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qastar.functions import split_literal, trim_whitespace

# Largest number of rows a side may hold to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep a fixed, ordered column list without casts; a missing one fails."""
    return df.select(*[F.col(f"`{c}`") for c in columns])


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    out: str = "rn",
) -> DataFrame:
    """Number rows from 1 within each key, in the given order (as long)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(window).cast("long"))


def sort_key(name: str, direction: str) -> Column:
    """``asc`` or ``desc`` on a column, NULLs last either way."""
    c = F.col(f"`{name}`")
    return c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last()


def total_order(
    df: DataFrame,
    keys: Sequence[str],
    leading: Sequence[tuple[str, str]],
    skip: Sequence[str] = (),
) -> list[Column]:
    """``leading`` (name, direction) pairs, then every other column ascending.

    NULLs sort last throughout. Only rows equal in every ordered column stay
    tied, so the first row per key is the same on every run and in every
    engine. Columns in ``skip`` (large texts) are left out of the order, so
    plans that do not output them can prune them before the shuffle.
    """
    named = set(keys) | {name for name, _ in leading} | set(skip)
    order = [sort_key(name, direction) for name, direction in leading]
    order += [sort_key(c, "asc") for c in df.columns if c not in named]
    return order


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    leading: Sequence[tuple[str, str]],
    skip: Sequence[str] = (),
) -> DataFrame:
    """One whole row per key: the first in ``total_order(df, keys, leading)``.

    Planned as a row-number window with a rank filter, which Spark runs as a
    partial ``WindowGroupLimit`` before the shuffle and a final one after it.
    """
    ranked = number_rows(df, keys, total_order(df, keys, leading, skip), out="__rank")
    return ranked.where(F.col("__rank") == 1).drop("__rank")


def top_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered 1..k."""
    window = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= k
    )


def delimited_tokens(
    df: DataFrame,
    id_col: str,
    text_col: str,
    sep: str,
    id_out: str | None = None,
) -> DataFrame:
    """One row per piece of a delimited string: (id, position, token).

    Empty pieces are kept (``''`` gives one empty token), positions count every
    piece from 1, and tokens are trimmed of Unicode White_Space. Rows whose
    string is NULL give no rows; the NULL filter reaches the scan.
    """
    pieces = (
        df.where(F.col(text_col).isNotNull())
        .select(
            F.col(id_col).alias(id_out or id_col),
            F.posexplode(split_literal(text_col, sep)).alias("pos", "piece"),
        )
    )
    return pieces.select(
        id_out or id_col,
        (F.col("pos") + 1).cast("int").alias("position"),
        trim_whitespace("piece").alias("token"),
    )


def checked_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the side is
    returned unchanged and Spark shuffles both sides, with adaptive skew-join
    handling for hot keys.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
