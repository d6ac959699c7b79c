"""Near-duplicate documents: SimHash fingerprints linked through vantage-point trees.

A tree node holds one fingerprint (the vantage point) and a distance. Nearer
fingerprints go to its inner side, the others to its outer side. By the
triangle inequality, a fingerprint on the outer side can only have inner
neighbours within ``r`` bits if its own distance exceeds the node's by at most
``r``; those near the boundary are sent to both sides. So every pair within
``r`` bits meets in some leaf, and each leaf is searched on its own.

Every level of a tree copies more boundary fingerprints, so a tree over the whole
table would copy more the larger it is. Fingerprints are therefore grouped by
parts of their bits first, and trees search within the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qastar.llm.bpe import id_and_text, slices
from qastar.operators.components import connected_components
from qastar.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints that a leaf and a group aim at, those from which on a group is
#: split across tasks, and the most that are sampled to fit a tree.
LEAF_ROWS = 2048
GROUP_ROWS = 8192
CROWDED_ROWS = 65_536
SAMPLE_ROWS = 50_000


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if over half of the text's shingle hashes have it set.

    Words are split at ASCII white space, with A-Z in lower case. A text of
    fewer words is one shingle; one without words has fingerprint 0.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def distances(values: np.ndarray, value: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ value)


class VantageTree:
    """Splits fingerprints into leaves; fitted on a sample, it routes any fingerprint."""

    def __init__(self, sample: np.ndarray, leaves: float, reach: int):
        """``leaves``: how many leaves the sampled fingerprints should fill."""
        self._reach, self._split = reach, None
        best = None
        for point in sample[:: max(1, len(sample) // 16)][:16] if leaves > 1 else ():
            away = distances(sample, point)
            for share in (0.35, 0.5, 0.65):
                radius = int(np.quantile(away, share))
                inner, near = np.mean(away <= radius), np.mean(away <= radius + reach)
                # Even sides with few fingerprints at the boundary.
                largest = max(near, 1 - inner)
                if inner < 1 and (best is None or largest < best[0]):
                    best = largest, point, radius
        if best and best[0] < 0.95:
            _, point, radius = best
            away = distances(sample, point)
            self._split = point, radius
            sides = sample[away <= radius], sample[away > radius]
            self._inner, self._outer = (
                VantageTree(side, leaves * len(side) / len(sample), reach) for side in sides
            )

    def route(self, values: np.ndarray) -> list[np.ndarray]:
        """For each leaf, in order, the positions of the values that it must see."""
        if self._split is None:
            return [np.arange(len(values))]
        away = distances(values, self._split[0])
        inner = np.flatnonzero(away <= self._split[1] + self._reach)
        outer = np.flatnonzero(away > self._split[1])
        return [side[found] for side, tree in ((inner, self._inner), (outer, self._outer))
                for found in tree.route(values[side])]


def link_groups(values: np.ndarray, reach: int) -> Iterator[tuple[int, int]]:
    """(position, position of its group's first) within one leaf; links chain.

    Each found value searches only those not found yet, so a large group of
    near copies costs one link each and not one for every pair.
    """
    order, left = np.arange(len(values)), values
    while len(order):
        first, waiting = order[0], [left[0]]
        order, left = order[1:], left[1:]
        while waiting and len(order):
            near = distances(left, waiting.pop()) <= reach
            if near.any():
                for position in order[near].tolist():
                    yield position, first
                waiting.extend(left[near])
                order, left = order[~near], left[~near]


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, bits): every row's fingerprint, as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                bits = [fingerprint(text, words) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.array(bits, np.uint64).view(np.int64))],
                    ["doc_id", "bits"],
                )

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, bits long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest doc_id reachable over links. Texts
    without words, NULL included, have fingerprint zero and are linked like any
    other. Repeated rows stay; a row without an id gets the component of its
    fingerprint, or NULL if no row with an id is linked to it.
    """
    marked = stored(fingerprints(docs, words, id_col, text_col), "simhash")
    distinct = stored(
        marked.where(F.col("doc_id").isNotNull())
        .groupBy("bits").agg(F.min("doc_id").alias("first")),
        "simhash-distinct",
    )
    components = connected_components(near_links(distinct, max_bits), "first", "other")
    resolved = distinct.join(components.withColumnRenamed("node", "first"), "first", "left").select(
        "bits", F.coalesce("component", "first").alias("component_id")
    )
    return marked.join(resolved, "bits", "left").select(
        "doc_id",
        F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(first, other): links that join all fingerprints within ``max_bits`` bits.

    Cut into ``max_bits + 1`` blocks, two such fingerprints agree in a whole
    block. So each is sent to one group per block, chosen by the block's low
    bits: as many copies at any size. More bits are used as the table grows, and
    a vantage-point tree searches each group. Groups that are crowded all the
    same are first split across tasks by a tree fitted on at most SAMPLE_ROWS of
    their fingerprints.
    """
    rows = distinct.count()
    blocks, width = max_bits + 1, 64 // (max_bits + 1)
    used = min(width, (rows // GROUP_ROWS).bit_length())
    keys = [
        F.shiftrightunsigned("bits", block * width).bitwiseAND(F.lit((1 << used) - 1).cast("long"))
        + F.lit(block << used)
        for block in range(blocks if used else 1)
    ]
    keyed = distinct.select("bits", "first", F.explode(F.array(*keys)).alias("group"))
    sizes = keyed.groupBy("group").count().where(F.col("count") > CROWDED_ROWS)
    # At most one row for each value of a block, and for CROWDED_ROWS fingerprints.
    crowded = {r["group"]: r["count"] for r in sizes.toLocalIterator()}
    keyed = keyed.withColumn("leaf", F.lit(0))
    if crowded:
        within = keyed.join(F.broadcast(sizes), "group", "left_semi")
        keyed = _split_crowded(keyed, within, crowded, max_bits)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        values = group["bits"].to_numpy().view(np.uint64)
        first = group["first"].to_numpy()
        own = VantageTree(values, len(values) / LEAF_ROWS, max_bits)
        links = [(first[part[a]], first[part[b]]) for part in own.route(values)
                 for a, b in link_groups(values[part], max_bits)]
        return pd.DataFrame(links, columns=["first", "other"], dtype="int64")

    return keyed.groupBy("group", "leaf").applyInPandas(search, "first long, other long")


def _split_crowded(keyed: DataFrame, within: DataFrame, crowded: dict[int, int], max_bits: int) -> DataFrame:
    """``keyed`` with its rows in crowded groups (``within``) dealt to the leaves of one tree."""
    names = np.array(sorted(crowded), np.int64)
    share = min(1.0, SAMPLE_ROWS / sum(crowded.values()))
    points = np.array([r.bits for r in within.select("bits").sample(share, SEED).toLocalIterator()], np.int64)
    tree = VantageTree(points.view(np.uint64), min(max(crowded.values()) / GROUP_ROWS, SAMPLE_ROWS / 16), max_bits)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = np.isin(batch.column("group").to_numpy(), names)
            busy = np.flatnonzero(full)
            leaves = tree.route(batch.column("bits").to_numpy()[busy].view(np.uint64))
            for leaf, found in enumerate([np.flatnonzero(~full), *(busy[part] for part in leaves)]):
                columns = batch.take(pa.array(found)).columns[:-1]
                leaf_column = pa.array(np.full(len(found), leaf, np.int32))
                yield pa.RecordBatch.from_arrays([*columns, leaf_column], batch.schema.names)

    return keyed.mapInArrow(route, keyed.schema)
