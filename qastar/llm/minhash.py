"""Document fingerprints: one-permutation MinHash with packed low-order bits.

Every word shingle is hashed once. The hash's leading bits name one of 256 bins
and its other bits compete for the bin's minimum. An empty bin takes the value
of the first filled bin in a pseudo-random order of its own (optimal
densification), which depends only on which bins are filled. Of each minimum
the four lowest bits are kept; the share of bins that agree by chance is taken
out of the likeness.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
_PER_LONG = 64 // BITS
_SHIFT = 63 - (BINS.bit_length() - 1)  # hashes are cut to 63 bits, so that they sort by bin
_HIGHEST = (1 << _SHIFT) - 1
# Probes of an empty bin that are tried one by one; texts of a few words need more.
_PROBES = 48
# Rows a range of neighbouring documents aims at, and the most ranges there are.
RANGE_ROWS = 1000
MAX_RANGES = 10_000


def add_fingerprint(df: DataFrame, text_col: str, out: str,
                    words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds ``out``: the packed fingerprint of a text, as an array of 16 longs.

    Words are split at white space and compared in lower case. A text of fewer
    words than a shingle is one shingle; one without words, or NULL, has a
    fingerprint of zeros. Each step is a column of its own, so that it is
    computed once a row.
    """
    tokens = F.filter(F.split(F.lower(F.col(text_col)), r"\s+"), lambda w: w != "")
    df = df.withColumn("__words", F.transform(tokens, lambda w: F.xxhash64(w)))
    count = F.size("__words")
    shingles = F.transform(
        F.sequence(F.lit(0), count - words),
        lambda i: F.xxhash64(*(F.get("__words", i + j) for j in range(words))),
    )
    hashes = (
        F.when(count >= words, shingles)
        .when(count > 0, F.array(F.xxhash64("__words")))
        .otherwise(F.array().cast("array<long>"))
    )
    # One highest value a bin makes every bin present after the sort.
    markers = F.transform(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        lambda b: F.shiftleft(b.cast("long"), _SHIFT).bitwiseOR(F.lit(_HIGHEST)),
    )
    cut = F.transform(hashes, lambda h: F.shiftrightunsigned(h, 1))
    df = df.withColumn("__sorted", F.sort_array(F.concat(cut, markers)))
    bin_of = lambda h: F.shiftright(h, _SHIFT)
    least = F.filter(
        "__sorted",
        lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("__sorted", i - 1))),
    )
    value = lambda h: h.bitwiseAND(F.lit(_HIGHEST))
    df = df.withColumn(
        "__bins", F.transform(least, lambda h: F.when(value(h) != _HIGHEST, value(h)))
    )
    df = df.withColumn("__dense", F.transform("__bins", _densified))
    # One expression a long: inside a lambda, the bins would be computed for each.
    low = F.array(*(
        F.aggregate(
            F.slice("__dense", start, _PER_LONG),
            F.lit(0).cast("long"),
            lambda packed, v: F.shiftleft(packed, BITS).bitwiseOR(v.bitwiseAND(F.lit((1 << BITS) - 1))),
        )
        for start in range(1, BINS + 1, _PER_LONG)
    ))
    return df.withColumn(out, low).drop("__words", "__sorted", "__bins", "__dense")


def _densified(value: Column, i: Column) -> Column:
    """A bin's own value, or that of the first filled bin in its order.

    The order steps through the bins by an odd number that differs from bin to
    bin; where no probe finds a filled bin, the least hash of the two bins'
    numbers decides.
    """
    step = i * 74 + 91
    probes = [F.get("__bins", (i + step * t).bitwiseAND(F.lit(BINS - 1))) for t in range(1, _PROBES)]
    rest = F.array_min(
        F.transform(
            "__bins",
            lambda v, j: F.when(v.isNotNull(), F.struct(F.xxhash64(i, j).alias("rank"), v.alias("v"))),
        )
    )["v"]
    return F.coalesce(value, *probes, rest, F.lit(0).cast("long"))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard likeness (0 to 1) of the shingle sets behind two fingerprints."""
    marks = F.lit(int("1" * _PER_LONG, 16))
    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        any_bit = reduce(Column.bitwiseOR, [F.shiftrightunsigned(bits, n) for n in range(BITS)])
        return F.bit_count(any_bit.bitwiseAND(marks))
    different = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (1 - different / BINS - chance) / (1 - chance))


def as_hex(fingerprint: str) -> Column:
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.lower(F.hex(v)), 16, "0")), "")


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, print, next_text, next_print): each document beside its successor.

    Documents follow each other by ascending id, NULL ids first and repeated ids
    by text; the first document follows the last. Rows are dealt to ranges of
    neighbouring ids, and the first rows of a range are also sent to the range
    before, so no task sees more than its range. NULL texts are empty.
    """
    rows = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-(1 << 63))).alias("key"),
        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
    )
    ranged, firsts = _ranges(rows)
    borders = [
        (first, firsts[n - 1][0], n == 0) for n, (_, first) in enumerate(firsts)
    ]
    border = docs.sparkSession.createDataFrame(borders, "key long, range double, wraps boolean")
    # One row a range at most MAX_RANGES rows.
    copies = rows.join(F.broadcast(border), "key").withColumn("copy", F.lit(True))
    both = ranged.withColumns({"wraps": F.lit(False), "copy": F.lit(False)}).unionByName(copies)
    both = add_fingerprint(both, "text", "print")
    order = Window.partitionBy("range").orderBy("wraps", "key", "copy", "text")
    following = both.select(
        "doc_id", "text", "print", "copy",
        F.lead("text").over(order).alias("next_text"),
        F.lead("print").over(order).alias("next_print"),
    )
    return following.where(~F.col("copy")).drop("copy")


def _ranges(rows: DataFrame) -> tuple[DataFrame, list[tuple[float, int]]]:
    """Rows with the range their key lies in, and (range, first key) in order."""
    count = rows.count()
    parts = max(1, min(MAX_RANGES, count // RANGE_ROWS))
    shares = [n / parts for n in range(1, parts)]
    cuts = []
    if shares:
        cuts = rows.select(F.col("key").cast("double")).approxQuantile("key", shares, 0.1 / parts)
    splits = [float("-inf"), *sorted(set(cuts or [0.0])), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="position", outputCol="range").transform(
        rows.withColumn("position", F.col("key").cast("double"))
    ).drop("position")
    firsts = ranged.groupBy("range").agg(F.min("key")).orderBy("range").collect()
    return ranged, [tuple(row) for row in firsts]


def compare_with_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of the document with its second half replaced.

    The last half of the characters, rounded down, gives way to as many from the
    start of the next document (all, if it has fewer). Returns (doc_id, n_chars,
    edited, print, edited_print, near_edited, near_next) for every row; the
    likenesses are estimated from the fingerprints alone.
    """
    pairs = with_next(docs, id_col, text_col)
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half)
    )
    pairs = pairs.select("doc_id", length.cast("long").alias("n_chars"), edited.alias("edited"),
                         "print", "next_print")
    return add_fingerprint(pairs, "edited", "edited_print").select(
        "doc_id", "n_chars", "edited", "print", "edited_print",
        likeness("print", "edited_print").alias("near_edited"),
        likeness("print", "next_print").alias("near_next"),
    )
