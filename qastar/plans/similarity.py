"""Near-duplicate question titles: an exact Jaccard similarity join.

Each title becomes a set of words, ordered globally from rarest to most common.
Two sets of ``n`` and ``m`` words whose Jaccard index reaches ``t`` share at
least ``o = ceil(t / (1 + t) * (n + m))`` words, so the first two that they share
lie among the first ``n - o + 2`` and ``m - o + 2`` words. Joining on both sizes
and a pair of those words finds every qualifying pair of sets, and few others,
since two rare words seldom meet by chance. Every candidate is then verified
with its exact index. Identical word sets are grouped first, so a title reposted
many times is compared once and its copies are paired with each other directly.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qastar.functions import WHITESPACE
from qastar.session import shared_dir, stored

THRESHOLD_TENTHS = 7  # Jaccard threshold 0.7, kept as an exact fraction.
# Pairs with a set of more words are joined on single words, of which they have fewer than pairs.
PAIRED_WORDS = 64

_WORD_SPLIT = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in WHITESPACE) + "]+"


@F.pandas_udf(T.StringType())
def casefold(titles: pd.Series) -> pd.Series:
    """Unicode case folding (``str.casefold``), one Arrow batch at a time."""
    return titles.map(lambda t: t.casefold() if isinstance(t, str) else t)


def title_word_sets(stg_questions: DataFrame) -> DataFrame:
    """(question_id, words): distinct case-folded words with '?' stripped from both ends."""
    words = F.transform(
        F.split(casefold(F.col("title")), _WORD_SPLIT, -1), lambda w: F.btrim(w, F.lit("?"))
    )
    cleaned = F.array_sort(F.array_distinct(F.filter(words, lambda w: w != F.lit(""))))
    return (
        stg_questions.where(F.col("title").isNotNull())
        .select(F.col("id").alias("question_id"), cleaned.alias("words"))
        .where(F.size("words") > 0)
    )


def _ceil_share(size: Column, of: int) -> Column:
    """``size * THRESHOLD_TENTHS / of`` rounded up, in integers."""
    return F.floor((size * THRESHOLD_TENTHS + of - 1) / of).cast("int")


def _join_keys(words: Column, size: Column, smaller: bool) -> Column:
    """Keys under which a set meets similar ones, as the smaller or the larger of two.

    ``words`` are ordered from the rarest on. Keys are hashes: one that two sets
    share by chance only adds a candidate.
    """
    least = F.greatest(_ceil_share(size, 10), F.lit(1))
    most = F.least(F.floor(size * 10 / THRESHOLD_TENTHS).cast("int"), F.lit(PAIRED_WORDS))
    first, last = (size, most) if smaller else (least, size)

    def with_size(other: Column) -> Column:
        shared = _ceil_share(size + other, 10 + THRESHOLD_TENTHS)
        # Sets of one word share only that.
        prefix = F.slice(words, 1, F.least(size - shared + 2, size))
        sizes = (F.least(size, other), F.greatest(size, other))
        pairs = F.flatten(F.transform(prefix, lambda a, i: F.transform(
            F.slice(prefix, i + 2, F.size(prefix)), lambda b: F.xxhash64(*sizes, a, b)
        )))
        return F.when(shared > 1, pairs).otherwise(F.transform(prefix, lambda a: F.xxhash64(*sizes, a)))

    none = F.array().cast("array<long>")
    paired = F.when(
        (size <= PAIRED_WORDS) & (first <= last), F.flatten(F.transform(F.sequence(first, last), with_size))
    ).otherwise(none)
    single = F.when(
        F.floor(size * 10 / THRESHOLD_TENTHS) > PAIRED_WORDS,
        F.transform(F.slice(words, 1, size - _ceil_share(size, 10) + 1), lambda a: F.xxhash64(a)),
    ).otherwise(none)
    return F.concat(paired, single)


def near_duplicate_questions(stg_questions: DataFrame) -> DataFrame:
    """Pairs of questions whose title word sets have a Jaccard index of at least 0.7."""
    shared_dir(stg_questions.sparkSession)
    sets = title_word_sets(stg_questions)
    distinct_sets = (
        sets.groupBy("words")
        .agg(F.count(F.lit(1)).alias("copies"))
        .checkpoint(eager=True)
        .withColumn("set_id", F.monotonically_increasing_id())
        .withColumn("size", F.size("words"))
        .checkpoint(eager=True)
    )
    members = sets.join(distinct_sets.select("words", "set_id"), "words").select(
        "question_id", "set_id"
    )

    frequency = (
        distinct_sets.select(F.explode("words").alias("word"), "copies")
        .groupBy("word")
        .agg(F.sum("copies").alias("df"))
    )
    ordered = (
        distinct_sets.select("set_id", "size", F.explode("words").alias("word"))
        .join(frequency, "word")
        .groupBy("set_id", "size")
        .agg(F.array_sort(F.collect_list(F.struct("df", "word"))).alias("entries"))
        .select("set_id", "size", F.col("entries.word").alias("ordered"))
    )
    ordered = stored(ordered, "ordered-titles")
    a, b = (
        ordered.select("set_id", "size", F.explode(_join_keys(F.col("ordered"), F.col("size"), smaller)).alias("key"))
        .alias(name)
        for name, smaller in (("a", True), ("b", False))
    )
    candidates = (
        # Spark would judge the keys by the size of the titles, and broadcast too many.
        a.join(b.hint("merge"), F.col("a.key") == F.col("b.key"))
        .where(
            (F.struct("a.size", "a.set_id") < F.struct("b.size", "b.set_id"))
            & (F.col("a.size") * 10 >= F.col("b.size") * THRESHOLD_TENTHS)
        )
        .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b"))
        .distinct()
    )
    words_a = distinct_sets.select(F.col("set_id").alias("set_a"), F.col("words").alias("wa"))
    words_b = distinct_sets.select(F.col("set_id").alias("set_b"), F.col("words").alias("wb"))
    similar = (
        candidates.join(words_a, "set_a")
        .join(words_b, "set_b")
        .withColumn("shared", F.size(F.array_intersect("wa", "wb")))
        .withColumn("either", F.size(F.array_union("wa", "wb")))
        .where(F.col("shared") * 10 >= F.col("either") * THRESHOLD_TENTHS)
        .select(
            "set_a",
            "set_b",
            (F.col("shared").cast("double") / F.col("either").cast("double")).alias("similarity"),
        )
    )
    member_a = members.select(F.col("set_id").alias("set_a"), F.col("question_id").alias("x"))
    member_b = members.select(F.col("set_id").alias("set_b"), F.col("question_id").alias("y"))
    across = similar.join(member_a, "set_a").join(member_b, "set_b").select("x", "y", "similarity")
    # Copies of one word set are pairs of similarity 1.
    copies_a = members.select("set_id", F.col("question_id").alias("x"))
    copies_b = members.select("set_id", F.col("question_id").alias("y"))
    within = (
        copies_a.join(copies_b, "set_id")
        .where(F.col("x") < F.col("y"))
        .select("x", "y", F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(within).select(
        F.least("x", "y").alias("question_id_a"),
        F.greatest("x", "y").alias("question_id_b"),
        "similarity",
    )
