"""Approximate nearest neighbours over balanced posting lists.

Vectors are grouped around centroids fitted on a sample. A vector near a
boundary is kept in the lists of several centroids. For a query, a search
through the neighbour graph of the centroids selects the lists whose centroids
lie within a ratio of the nearest one's distance, and only those lists are
compared. The ratio is measured: for some queries the true neighbours are found
by comparing them with everything, and the ratio is the least that would have
reached most of them. Clustered vectors so need few lists; vectors without any
structure need many, because no index can tell where their neighbours lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qastar.operators import top_per_group
from qastar.session import stored

#: Most vectors that centroids are fitted on, vectors a list aims at, most lists.
SAMPLE_ROWS, LIST_ROWS, MAX_LISTS = 20_000, 256, 4096
#: A vector joins at most COPIES lists, up to this ratio of its nearest centroid's distance.
STORE_RATIO, COPIES = 1.03, 2
#: Queries whose true neighbours are looked up, and the share of these to be reached.
TUNING_QUERIES, REACHED = 256, 0.97
#: Vectors of a cell, and queries that one task compares with them.
CELL_ROWS, CELL_QUERIES = 16_384, 16_384
#: Vectors that a task routes at once.
ROUTED_ROWS = 256
#: Neighbours of a centroid in the graph, centroids where a search starts, and
#: those opened to place a vector.
_DEGREE, _ENTRIES, _PLACING_STEPS = 24, 64, 6


class Centroids:
    """Centroids and the graph of their nearest neighbours, small enough for every task."""

    def __init__(self, sample: np.ndarray, lists: int, longest: float):
        self.longest = longest
        points = self.lift(sample)
        centres = points[np.random.default_rng(1).permutation(len(points))[:lists]]
        share, penalty = len(points) / lists, np.zeros(lists, np.float32)
        for _ in range(12):
            own, away = self._owners(points, centres, penalty)
            sizes = np.bincount(own, minlength=lists)
            order = np.argsort(own, kind="stable")
            used = np.flatnonzero(sizes)
            starts = np.searchsorted(own[order], used)
            centres[used] = np.add.reduceat(points[order], starts) / sizes[used, None]
            # Full lists become less attractive, so that sizes even out.
            penalty += np.float32(0.02 * away) * np.clip(sizes / share - 1, -1, 2).astype(np.float32)
        self.centres = centres
        degree = min(_DEGREE, lists)
        near = [np.argpartition(self.squares(part), degree - 1, axis=1)[:, :degree]
                for part in np.array_split(centres, -(-lists // 1024))]
        # A ring through all centroids keeps the graph connected.
        self._links = np.column_stack([np.concatenate(near), np.roll(np.arange(lists), 1)])

    @staticmethod
    def _owners(points: np.ndarray, centres: np.ndarray, penalty: np.ndarray) -> tuple[np.ndarray, float]:
        """Each point's centroid, and the mean squared distance; in parts, to bound memory."""
        own, away, lengths = [], 0.0, (centres**2).sum(axis=1)
        for part in np.array_split(points, -(-len(points) // 2048)):
            near = lengths + penalty - 2 * part @ centres.T
            own.append(near.argmin(axis=1))
            away += float((near.min(axis=1) + (part**2).sum(axis=1)).sum())
        return np.concatenate(own), max(away / len(points), 1e-9)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """One more component makes all vectors equally long, so that the largest
        inner product is the smallest distance."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.clip(1 - (scaled**2).sum(axis=1), 0, None))
        return np.column_stack([scaled, rest]).astype(np.float32)

    def squares(self, points: np.ndarray, entries: slice = slice(None)) -> np.ndarray:
        """Squared distances of points to centroids."""
        centres = self.centres[entries]
        apart = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * points @ centres.T
        return np.maximum(apart, 0)

    def nearest(self, points: np.ndarray, ratio: float, most: int, steps: int,
                sizes: np.ndarray | None = None, need: int = 0) -> list[np.ndarray]:
        """For each point, at most ``most`` lists within ``ratio`` of its nearest centroid.

        A search begins at the nearest of some fixed centroids. Every step opens,
        for each point, the nearest centroid not yet opened and measures its
        neighbours; it ends after ``steps``, or when that centroid is beyond the
        ratio. With the ``sizes`` of the lists, those opened until they hold
        ``need`` vectors are chosen whatever their distance.
        """
        held, forced = np.zeros(len(points), np.int64), np.zeros((len(points), len(self.centres)), bool)
        known = np.full((len(points), len(self.centres)), np.inf, np.float32)
        known[:, :_ENTRIES] = self.squares(points, slice(_ENTRIES))
        waiting, rows, least = known.copy(), np.arange(len(points)), known.min(axis=1)
        for _ in range(min(steps, len(self.centres))):
            best = waiting[rows].argmin(axis=1)
            on = waiting[rows, best] <= least[rows] * ratio**2
            if need:
                short = (held[rows] < need) & np.isfinite(waiting[rows, best])
                forced[rows[short], best[short]] = True
                held[rows] += sizes[best]
                on |= short
            rows, best = rows[on], best[on]
            if not len(rows):
                break
            links = self._links[best]
            apart = self.centres[links] - points[rows][:, None, :]
            found, at = np.einsum("ijk,ijk->ij", apart, apart), rows[:, None]
            fresh = np.isinf(known[at, links])
            known[at, links] = found
            least[rows] = np.minimum(least[rows], found.min(axis=1))
            waiting[at, links] = np.where(fresh, found, waiting[at, links])
            waiting[rows, best] = np.inf
        within = (known <= known.min(axis=1, keepdims=True) * ratio**2) | forced
        if most >= len(self.centres):
            return [np.flatnonzero(row) for row in within]
        order = np.argsort(np.where(within, known, np.inf), axis=1)[:, :most]
        return [o[w[o]] for o, w in zip(order, within)]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, v) of vectors with an id, finite components and a length above zero."""
    v = F.col("v")
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("vec_id"),
        F.col(f"`{vector_col}`").cast("array<double>").alias("v"),
    )
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & ~bad & F.exists(v, lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for every query.

    ``is_query`` maps the id column to a condition that marks the queries; all
    other usable vectors, and the other queries, are candidates. Score is the
    inner product in double precision; ties go to the smaller id. Vectors that
    are NULL, zero or have NULL or non-finite components take no part, nor do
    those of another dimension than most. A repeated id counts once.
    """
    rows = usable(vectors, id_col, vector_col)
    stats = rows.agg(
        F.count("*"), F.mode(F.size("v")),
        F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))),
    ).first()
    count, dimension, longest = stats
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    if not count:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("v") == dimension)
    sample = rows.select("v").sample(min(1.0, SAMPLE_ROWS / count), 7).limit(2 * SAMPLE_ROWS).toPandas()
    points = np.array(sample["v"].tolist() or rows.select("v").limit(1).toPandas()["v"].tolist())
    lists = int(min(max(1, count // LIST_ROWS), MAX_LISTS, len(points)))
    index = Centroids(points, lists, longest)

    entries = stored(_route(rows, index, STORE_RATIO, COPIES, _PLACING_STEPS), "posting-lists")
    queries = rows.where(is_query(F.col("vec_id")))
    ratio = _measured_ratio(entries, queries, index, k)
    # One number for each of at most MAX_LISTS lists.
    sizes = np.zeros(lists, int)
    for row in entries.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    # Enough for ``k`` others, even if every vector is met in COPIES lists.
    probes = _route(queries, index, ratio, lists, lists, sizes, COPIES * (k + 1))
    found = _compare(entries, probes, queries, _cells(sizes), k)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    # At most k rows a query and cell.
    ranked = (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .groupBy("query_id").agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("rank", "found"))
    )
    return ranked.select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"),
        (-F.col("found.s")).alias("score"),
    )


def _measured_ratio(entries: DataFrame, queries: DataFrame, index: Centroids, k: int) -> float:
    """The distance ratio within which REACHED of the true neighbours of some queries lie."""
    # At most TUNING_QUERIES rows, those with the smallest hashes.
    chosen = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TUNING_QUERIES).toPandas()
    if not len(chosen):
        return 1.0
    asked, ids, width = np.stack(chosen["v"].to_numpy()), chosen["vec_id"].to_numpy(), k * COPIES

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best finds of every chosen query in all rows of a task."""
        scores = np.full((len(ids), width), -np.inf)
        found = np.full((len(ids), width, 2), -1, np.int64)
        for batch in batches:
            vectors = np.stack(batch.column("v").to_numpy(zero_copy_only=False))
            place = np.column_stack([batch.column("vec_id").to_numpy(), batch.column("list").to_numpy()])
            now = np.where(place[:, 0] == ids[:, None], -np.inf, asked @ vectors.T)
            scores = np.column_stack([scores, now])
            best = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            every = np.concatenate([found, np.broadcast_to(place, (len(ids), *place.shape))], axis=1)
            scores = np.take_along_axis(scores, best, axis=1)
            found = np.take_along_axis(every, best[:, :, None], axis=1)
        at = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_arrays(
            [pa.array(at[0]), pa.array(found[at][:, 0]), pa.array(found[at][:, 1]), pa.array(scores[at])],
            ["query", "vec_id", "list", "score"],
        )

    hits = entries.mapInArrow(compare, "query long, vec_id long, list long, score double")
    near = hits.groupBy("query", "vec_id").agg(F.max("score").alias("score"), F.collect_set("list").alias("lists"))
    near = top_per_group(near, ["query"], [F.col("score").desc(), "vec_id"], k).toPandas()
    away = np.sqrt(index.squares(index.lift(asked)))
    away /= np.maximum(away.min(axis=1, keepdims=True), 1e-6)
    needed = [away[query, lists].min() for query, lists in zip(near["query"], near["lists"])]
    # A little more, for rounding.
    return float(np.quantile(needed, REACHED)) * 1.0001 if needed else 1.0


def _route(rows: DataFrame, index: Centroids, ratio: float, most: int, steps: int,
           sizes: np.ndarray | None = None, need: int = 0) -> DataFrame:
    """(list, vec_id, v): every vector once for each of its lists.

    With ``sizes``, as for queries, only (list, vec_id): a query may read
    thousands of lists, too many to copy its vector for each.
    """
    kept = ["vec_id"] if sizes is not None else ["vec_id", "v"]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROUTED_ROWS):
                part = batch.slice(start, ROUTED_ROWS)
                vectors = np.stack(part.column("v").to_numpy(zero_copy_only=False))
                chosen = index.nearest(index.lift(vectors), ratio, most, steps, sizes, need)
                at = np.repeat(np.arange(part.num_rows), [len(c) for c in chosen])
                copies = part.select(kept).take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(chosen).astype(np.int32)), *copies.columns], ["list", *kept]
                )

    schema = "list int, vec_id long" if sizes is not None else "list int, vec_id long, v array<double>"
    return rows.select("vec_id", "v").mapInArrow(route, schema)


def _cells(sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """(list, first cell, cells): short lists share a cell, long ones have several."""
    out, cell, filled = [], 0, 0
    for number, size in enumerate(sizes.tolist()):
        if filled and filled + size > CELL_ROWS:
            cell, filled = cell + 1, 0
        parts = max(1, -(-size // CELL_ROWS))
        out.append((number, cell, parts))
        cell, filled = (cell + parts, 0) if parts > 1 else (cell, filled + size)
    return out


def _compare(entries: DataFrame, probes: DataFrame, queries: DataFrame, cells: list, k: int) -> DataFrame:
    """(query_id, vec_id, score): the best ``k`` of every query in every cell it reads."""
    # At most MAX_LISTS rows.
    cell_of = F.broadcast(entries.sparkSession.createDataFrame(cells, "list int, first int, parts int"))
    stocked = entries.join(cell_of, "list").withColumn(
        "cell", F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    )
    # A query reads many lists but few cells, so its vector joins last.
    asked = stored(
        probes.join(cell_of, "list")
        .withColumn("cell", F.explode(F.sequence("first", F.col("first") + F.col("parts") - 1)))
        .groupBy("cell", "vec_id").agg(F.collect_set("list").alias("lists"))
        .join(queries.dropDuplicates(["vec_id"]), "vec_id"),
        "probes",
    )
    # Queries of a busy cell are split, and its vectors go to each part.
    blocks = asked.groupBy("cell").agg(F.ceil(F.count("*") / CELL_QUERIES).cast("int").alias("blocks"))
    blocks = stored(blocks, "query-blocks")
    stocked = stocked.join(blocks, "cell").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    asked = asked.join(blocks, "cell").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    )

    def search(stock: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(stock) and len(queries):
            parts += _search_cell(stock, queries, k)
        return pd.concat(parts).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return (
        stocked.select("cell", "block", "list", "vec_id", "v").groupBy("cell", "block")
        .cogroup(asked.select("cell", "block", "lists", "vec_id", "v").groupBy("cell", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )


def _search_cell(stock: pd.DataFrame, queries: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The best ``k`` of each query among the vectors of the lists that it reads."""
    stock = stock.sort_values("list", kind="stable")
    ids, first, own = np.unique(stock["vec_id"].to_numpy(), return_index=True, return_inverse=True)
    vectors = np.stack(stock["v"].to_numpy()[first])
    quick = vectors.astype(np.float32)
    numbers, starts = np.unique(stock["list"].to_numpy(), return_index=True)
    members = np.split(own, starts[1:])
    longest = np.sqrt((vectors**2).sum(axis=1).max())
    width = min(k, len(ids))
    for start in range(0, len(queries), 256):
        part = queries.iloc[start:start + 256]
        asked, asking = np.stack(part["v"].to_numpy()), part["vec_id"].to_numpy()
        at = np.repeat(np.arange(len(part)), part["lists"].map(len))
        reads = np.concatenate(part["lists"].to_numpy())
        order = np.argsort(reads, kind="stable")
        at, reads = at[order], reads[order]
        scores, brief = np.full((len(part), len(ids)), -np.inf, np.float32), asked.astype(np.float32)
        for number, columns in zip(numbers, members):
            readers = at[slice(*np.searchsorted(reads, [number, number + 1]))]
            if len(readers):
                scores[readers[:, None], columns] = brief[readers] @ quick[columns].T
        scores[ids == asking[:, None]] = -np.inf
        last = np.partition(scores, -width, axis=1)[:, -width]
        # A margin for rounding: the final scores are summed in double precision.
        margin = 1e-5 * longest * np.sqrt((asked**2).sum(axis=1))
        row, column = np.nonzero((scores >= (last - margin)[:, None]) & np.isfinite(scores))
        exact = (asked[row] * vectors[column]).sum(axis=1)
        found = pd.DataFrame({"query_id": asking[row], "vec_id": ids[column], "score": exact})
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        yield found.groupby("query_id").head(k)
