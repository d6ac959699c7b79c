"""Importance resampling towards a target distribution.

Each text is a bag of hashed word runs. A bucket's gain is the log ratio of its
frequency in the target texts to that in the corpus, so the sum over a document
tells how much more likely the target would produce it. Adding Gumbel noise to
these weights and taking the highest scores draws documents without replacement
in proportion to their likelihood ratio.

Ranks come from a radix sort over stored rows. A pass looks at one digit of the
key, from the lowest to the highest: rows are counted by block and digit, prefix
sums turn the counts into places, and every block moves its rows there in order.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qastar.llm.bpe import slices
from qastar.session import stored

#: Hash buckets (at most 65,536), words of the longest run, and words that a document needs to be drawn.
BUCKETS, RUN_WORDS, LEAST_WORDS = 10_000, 1, 20
#: Bits of the key that one sorting pass looks at.
DIGIT_BITS = 11
#: Blocks that the sort aims at, and the fewest and most rows of one, as powers of two.
SORT_BLOCKS, BLOCK_BITS = 256, (10, 18)

# Letters and digits stay, A-Z in lower case, as does everything outside ASCII.
_WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def feature_buckets(text: bytes, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> tuple[int, np.ndarray]:
    """Number of words of a UTF-8 text, and the bucket of each run of 1 to ``run_words`` words."""
    words = text.translate(_WORD_BYTES).split()
    runs = list(words)
    for length in range(2, run_words + 1):
        runs += map(b" ".join, zip(*(words[i:] for i in range(length))))
    return len(words), (np.array(list(map(crc32, runs)), np.uint32) % buckets).astype("<u2")


def hashed_features(docs: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, doc_id, n_words, n_features, packed) for every row; ``row`` is its own number.

    ``packed`` holds the buckets, two bytes each. A NULL text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [feature_buckets(text, run_words, buckets) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                     pa.array([len(b) for _, b in found], pa.int64()),
                     pa.array([b.tobytes() for _, b in found], pa.binary())],
                    ["row", "doc_id", "n_words", "n_features", "packed"],
                )

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary").alias("text"),
    )
    return rows.mapInArrow(run, "row long, doc_id long, n_words long, n_features long, packed binary")


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all rows; every task sends one count a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for packed in batch.column("packed").to_pylist():
                counts += np.bincount(np.frombuffer(packed, "<u2"), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    summed = features.select("packed").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    totals = np.zeros(buckets, np.int64)
    for bucket, n in summed.collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus frequency, every bucket counted once more."""
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum() + size), float(target.sum() + size)
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
        for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())
    ], np.int64)


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel variate that depends on the id and the seed alone."""
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def importance_scores(features: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """(row, doc_id, n_words, n_features, weight, score) of hashed rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gains[np.frombuffer(p, "<u2")].sum()) for p in batch.column("packed").to_pylist()]
            noise = [gumbel_noise(i, seed) for i in batch.column("doc_id").to_pylist()]
            scores = [w + n for w, n in zip(weights, noise)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(weights, pa.int64()), pa.array(scores, pa.int64())],
                [*batch.schema.names[:4], "weight", "score"],
            )

    return features.select("row", "doc_id", "n_words", "n_features", "packed").mapInArrow(
        run, "row long, doc_id long, n_words long, n_features long, weight long, score long"
    )


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024,
             run_words: int = RUN_WORDS, buckets: int = BUCKETS, least_words: int = LEAST_WORDS,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    those with the highest scores, ties to the smaller id; ``rank`` counts them
    from 1 and is NULL for all others. NULL and empty texts have weight 0 and are
    never drawn. Repeated rows are drawn each on their own; a NULL id sorts last.
    An empty table gives no rows; an empty target draws the rarer words.
    """
    features = stored(hashed_features(docs, run_words, buckets, id_col, text_col), "features")
    texts = target.select(F.lit(None).alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    wanted = hashed_features(texts, run_words, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    scored = stored(importance_scores(features, gains, seed), "scores")
    able = scored.where(F.col("n_words") >= least_words)
    count, highest = able.agg(F.count("*"), F.max("score")).first()
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    drawn = count * percent // 100
    if not drawn:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    keys = able.select(
        "row", (F.lit(highest) - F.col("score")).alias("high"),
        # With the sign bit turned, ids compare like unsigned numbers.
        F.coalesce("doc_id", F.lit(2**63 - 1)).bitwiseXOR(F.lit(-(2**63))).alias("low"),
    )
    ranks = radix_places(keys, count).where(F.col("place") < drawn)
    return scored.join(ranks, "row", "left").select(*columns, (F.col("place") + 1).alias("rank"))


def radix_places(keys: DataFrame, count: int) -> DataFrame:
    """(row, place): the place from 0 of each row in the order of ``high``, then ``low``.

    Both are compared as unsigned 64-bit numbers; rows that are equal in both
    keep the order of ``row``. ``count`` is the number of rows. A digit in which
    no two rows can differ needs no pass.
    """
    bits = min(max(math.ceil(math.log2(count / SORT_BLOCKS)), BLOCK_BITS[0]), BLOCK_BITS[1])
    passes = []
    for key in ("low", "high"):
        turned = F.col(key).bitwiseXOR(F.lit(-(2**63)))
        least, most = (end + 2**63 for end in keys.agg(F.min(turned), F.max(turned)).first())
        passes += [(key, s) for s in range(0, 64, DIGIT_BITS) if least >> s != most >> s]
    placed = keys.withColumn("place", F.col("row"))
    # One pass numbers the rows even if all keys are equal.
    for key, shift in passes or [("high", 0)]:
        placed = stored(_counting_pass(placed, key, shift, bits), "radix-pass")
    return placed.select("row", "place")


def _digit(key: Column, shift: int) -> Column:
    return F.shiftrightunsigned(key, shift).bitwiseAND((1 << DIGIT_BITS) - 1)


def _counting_pass(placed: DataFrame, key: str, shift: int, bits: int) -> DataFrame:
    """All rows with new places: by one digit of ``key``, else in their old order."""
    blocks = placed.withColumn("block", F.shiftright("place", bits))
    counts = stored(
        blocks.groupBy("block", _digit(F.col(key), shift).alias("digit")).agg(F.count("*").alias("n")),
        "radix-counts",
    )
    # At most 2 ** DIGIT_BITS totals.
    totals = counts.groupBy("digit").agg(F.sum("n").alias("n")).orderBy("digit").toPandas()
    totals["base"] = totals["n"].cumsum() - totals["n"]
    bases = placed.sparkSession.createDataFrame(totals[["digit", "base"]], "digit long, base long")
    before = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
    offsets = counts.withColumn("before", before).join(F.broadcast(bases), "digit").select(
        "block", "digit", (F.col("base") + F.col("before")).alias("first")
    )

    def move(rows: pd.DataFrame, firsts: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        digits = (rows[key].to_numpy().view(np.uint64) >> np.uint64(shift)).astype(np.int64)
        digits &= (1 << DIGIT_BITS) - 1
        order = np.argsort(digits, kind="stable")
        digits = digits[order]
        firsts = firsts.set_index("digit")["first"]
        within = np.arange(len(digits)) - np.searchsorted(digits, digits)
        return rows.iloc[order].assign(place=firsts.loc[digits].to_numpy() + within)[
            ["place", "row", "high", "low"]
        ]

    return (
        blocks.groupBy("block").cogroup(offsets.groupBy("block"))
        .applyInPandas(move, "place long, row long, high long, low long")
    )
