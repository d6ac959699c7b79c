"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

Every block of vectors keeps one list per dimension, sorted by that component.
An anchor reads all lists from the end that its own sign favours, a step deeper
at a time, and scores each vector that it meets for the first time. The
components reached last, times the anchor's own, sum up to a threshold that no
vector unseen so far can exceed. Reading stops once the threshold falls strictly
below the last score that could still change, so ties are never lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qastar.operators import top_per_group
from qastar.session import stored

#: Vectors of a block, anchors that one task compares with a block, and the depth of the first reading step.
BLOCK_ROWS, BLOCK_ANCHORS, FIRST_STEP = 8192, 4096, 32
#: Positives of an anchor, negatives of a positive, and the least and greatest
#: percentage of the positive's score that a negative's may have.
POSITIVES, NEGATIVES, WINDOW = 5, 5, (80, 100)
SCALE = 256


class SortedLists:
    """A block of integer vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self._ascending = np.argsort(vectors, axis=0, kind="stable").T
        self._values = np.sort(vectors, axis=0).T

    def read(self, anchor: np.ndarray, needed: Callable[[np.ndarray, np.ndarray], int]) -> tuple[np.ndarray, np.ndarray]:
        """(positions, scores) of every vector that can matter to an anchor.

        After each step, ``needed(positions, scores)`` names the lowest score that
        could still change the result, given all that was seen.
        """
        used = np.flatnonzero(anchor)
        weights, rows = anchor[used], len(self.ids)
        up = weights > 0
        seen, unread, depth, step = np.zeros(rows, bool), np.ones(rows, bool), 0, FIRST_STEP
        scores = np.zeros(rows, np.int64)
        positions = np.empty(0, np.int64)
        # With nothing read, the best components alone bound every score.
        best = np.where(up, self._values[used, -1], self._values[used, 0])
        threshold = int(weights @ best)
        while threshold >= needed(positions, scores[positions]):
            if depth >= rows or not len(used):
                fresh = np.flatnonzero(unread)
            else:
                deeper = min(depth + step, rows)
                seen[self._ascending[used[up], rows - deeper:rows - depth]] = True
                seen[self._ascending[used[~up], depth:deeper]] = True
                fresh = np.flatnonzero(seen & unread)
                last = np.where(up, self._values[used, rows - deeper], self._values[used, deeper - 1])
                threshold, depth, step = int(weights @ last), deeper, 2 * step
            scores[fresh] = self.vectors[fresh] @ anchor
            unread[fresh] = False
            positions = np.flatnonzero(~unread)
            if len(positions) == rows:
                break
        return positions, scores[positions]


def ranked(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    if len(ids) > 4 * k:
        least = np.partition(scores, -k)[-k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(ids))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def whole_vectors(vectors: DataFrame, label: Column | None = None, id_col: str = "vec_id",
                  label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, label, v): components times SCALE, rounded down.

    Rows with a NULL id, label or vector, or with a NULL or non-finite component,
    are left out. ``label`` may name another label than the column's.
    """
    v = F.col(f"`{vector_col}`").cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    known = F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull() & ~bad
    label = F.col(f"`{label_col}`") if label is None else label
    return vectors.where(known).select(
        F.col(f"`{id_col}`").cast("long").alias("vec_id"), label.cast("long").alias("label"),
        F.transform(v, lambda x: F.floor(x * SCALE).cast("long")).alias("v"),
    )


def hard_negatives(rows: DataFrame, is_anchor: Callable[[Column], Column], positives: int = POSITIVES,
                   negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` are the (vec_id, label, v) of ``whole_vectors``; ``is_anchor`` maps
    the id to a condition. A score is the inner product with the anchor; higher
    ones come first, ties by smaller id. An anchor's positives are the first rows
    of its label. Each positive's negatives are the first rows of other labels
    whose score is within ``window`` percent of the positive's; a positive with
    none gives no row. Of rows with one id, one counts. Vectors of another
    dimension than most take no part. Empty tables give no rows.
    """
    rows = stored(rows, "whole-vectors")
    count, dimension = rows.agg(F.count("*"), F.mode(F.size("v"))).first()
    blocks = -(-count // BLOCK_ROWS) or 1
    rows = rows.where(F.size("v") == (dimension or 0)).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    )
    anchors = stored(rows.where(is_anchor(F.col("vec_id"))).drop("block"), "anchors")
    order = [F.col("positive_score").desc(), "positive_id"]
    near = _search(rows, blocks, anchors, lambda lists, group: _positives(lists, group, positives),
                   "anchor_id long, positive_id long, positive_score long")
    chosen = stored(top_per_group(near, ["anchor_id"], order, positives).drop("rank"), "positives")
    asking = anchors.join(
        chosen.groupBy("anchor_id").agg(
            F.collect_list("positive_id").alias("positive_ids"),
            F.collect_list("positive_score").alias("positive_scores"),
        ),
        F.col("vec_id") == F.col("anchor_id"),
    ).drop("anchor_id")
    found = _search(rows, blocks, asking, lambda lists, group: _negatives(lists, group, negatives, window),
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = [F.col("negative_score").desc(), "negative_id"]
    return top_per_group(found, ["anchor_id", "positive_id"], order, negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _search(rows: DataFrame, blocks: int, anchors: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Every anchor's finds in every block; anchors go to the blocks in groups."""
    groups = -(-anchors.count() // BLOCK_ANCHORS) or 1
    # A block is read once for each group, and each group goes to all blocks.
    stock = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    asking = anchors.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    names = [column.split()[0] for column in schema.split(", ")]

    def run(stock: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(stock) and len(group):
            lists = _lists(stock)
            found = list(search(lists, _one_each(group)))
        return pd.DataFrame(np.concatenate(found) if found else np.empty((0, len(names))), columns=names, dtype="int64")

    return (
        stock.groupBy("block", "group").cogroup(asking.groupBy("block", "group")).applyInPandas(run, schema)
    )


def _one_each(rows: pd.DataFrame) -> pd.DataFrame:
    """One row an id: of several, the one with the smallest label and vector."""
    if rows["vec_id"].is_unique:
        return rows
    order = sorted(range(len(rows)), key=lambda i: (rows["label"].iat[i], rows["v"].iat[i].tolist()))
    return rows.iloc[order].drop_duplicates("vec_id")


def _lists(stock: pd.DataFrame) -> SortedLists:
    stock = _one_each(stock)
    return SortedLists(stock["vec_id"].to_numpy(), stock["label"].to_numpy(), np.stack(stock["v"].to_numpy()))


def _positives(lists: SortedLists, anchors: pd.DataFrame, k: int) -> Iterator[np.ndarray]:
    for anchor, label, vector in zip(anchors["vec_id"], anchors["label"], anchors["v"]):
        able = (lists.labels == label) & (lists.ids != anchor)
        least = np.iinfo(np.int64).min

        def needed(positions: np.ndarray, scores: np.ndarray) -> int:
            scores = scores[able[positions]]
            return np.partition(scores, -k)[-k] if len(scores) >= k else least

        positions, scores = lists.read(vector, needed)
        positions, scores = positions[able[positions]], scores[able[positions]]
        first = ranked(lists.ids[positions], scores, k)
        yield np.column_stack([np.full(len(first), anchor), lists.ids[positions[first]], scores[first]])


def _negatives(lists: SortedLists, anchors: pd.DataFrame, k: int, window: tuple[int, int]) -> Iterator[np.ndarray]:
    columns = ("vec_id", "label", "v", "positive_ids", "positive_scores")
    for anchor, label, vector, ids, tops in zip(*(anchors[c] for c in columns)):
        able = lists.labels != label
        low, high = (np.asarray(tops) * percent for percent in window)

        def inside(scores: np.ndarray, i: int) -> np.ndarray:
            return np.flatnonzero((100 * scores >= low[i]) & (100 * scores <= high[i]))

        def needed(positions: np.ndarray, scores: np.ndarray) -> int:
            """The least score that any window still waits for: its k-th, else its lower end."""
            scores, waits = scores[able[positions]], []
            for i in np.flatnonzero(low <= high):
                found = scores[inside(scores, i)]
                waits.append(np.partition(found, -k)[-k] if len(found) >= k else -(-low[i] // 100))
            return min(waits, default=np.iinfo(np.int64).max)

        positions, scores = lists.read(vector, needed)
        positions, scores = positions[able[positions]], scores[able[positions]]
        for i, (positive, top) in enumerate(zip(ids, tops)):
            found = inside(scores, i)
            first = found[ranked(lists.ids[positions[found]], scores[found], k)]
            yield np.column_stack([
                np.full(len(first), anchor), np.full(len(first), positive), np.full(len(first), top),
                lists.ids[positions[first]], scores[first],
            ])
