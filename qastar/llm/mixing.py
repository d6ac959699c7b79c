"""Mixing sources to target weights, by thresholds on a hash of every document.

Every document has a fixed hash, and a source's documents are taken in the order
of their hashes until its target is met. No rows are sorted for that: sizes are
summed by source and hash bucket, the running sum tells in which bucket the
target is met, and only that bucket is divided further, until one document is
left in it. The mix is then a filter on the hash. Budgets are nested: a larger
target takes everything that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qastar.operators import checked_broadcast
from qastar.session import stored

#: A hash has LEVELS digits of DIGIT_BITS bits; each level divides a bucket by one digit.
DIGIT_BITS, LEVELS = 12, 5
_WHITE_SPACE = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w")
    return F.coalesce(F.length(F.translate(marks, _WHITE_SPACE, "")), F.lit(0)).cast("long")


def document_hash(id_col: str, seed: int) -> Column:
    """A number from 0 up to 2 ** 60 that depends on the id and the seed alone."""
    spare = 64 - DIGIT_BITS * LEVELS
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")), spare)


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """(source, source_size, target) from rows of (source, source_size, weight).

    The targets add up to ``share`` of all sizes and follow the weights, but none
    exceeds ``most`` times its source's size; what a source cannot give is shared
    among the others by weight.
    """
    limit, weight = F.col("source_size") * F.lit(float(most)), F.col("weight")
    rate, held = 0.0, -1
    while True:
        full = limit <= weight * F.lit(rate)
        now, total, given, open_weight = sources.agg(
            F.count_if(full), F.sum("source_size"),
            F.sum(F.when(full, limit)), F.sum(F.when(~full, weight)),
        ).first()
        if now == held or not open_weight:
            break
        held, rate = now, (share * total - (given or 0)) / open_weight
    target = F.when(full, limit).otherwise(weight * F.lit(rate))
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 1.0,
             seed: int = 1, size: Column | None = None, id_col: str = "doc_id",
             source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(source, source_size, target, rounds, below): how much of each source to take.

    ``weights`` has one row (source, weight) a source, NULL allowed as a source;
    documents of other sources are left out. ``size`` is a document's size, by
    default its words. All documents of a source are taken ``rounds`` times, and
    those whose hash is less than ``below`` once more. What is taken misses the
    target by at most half of one document. Empty tables give no rows.
    """
    size = word_count(F.col(f"`{text_col}`")) if size is None else size
    rows = stored(
        docs.select(F.col(f"`{source_col}`").alias("source"), size.cast("long").alias("size"),
                    document_hash(id_col, seed).alias("hash")),
        "mix-sizes",
    )
    named = weights.select(F.col("source").alias("named"), "weight")
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(
        sums.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named"), "mix-sources"
    )
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    targets = stored(
        source_targets(sources, share, most)
        .withColumn("rounds", F.coalesce(rounds, F.lit(0)).cast("long")),
        "mix-targets",
    )
    below = _thresholds(rows, targets)
    return targets.join(below, F.col("source").eqNullSafe(F.col("held")), "left").select(
        *targets.columns, F.coalesce("below", F.lit(0)).alias("below")
    )


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """(held, below): the hash at which each source has met what its full rounds leave."""
    rest = F.col("target") - F.col("rounds") * F.col("source_size")
    cuts = targets.select(
        F.col("source").alias("held"), rest.alias("rest"), F.lit(0).cast("long").alias("below")
    ).where("rest > 0")
    running = Window.partitionBy("held").orderBy("digit").rowsBetween(Window.unboundedPreceding, 0)
    inside = rows.join(checked_broadcast(cuts), F.col("source").eqNullSafe(F.col("held")))
    for level in reversed(range(LEVELS)):
        shift = level * DIGIT_BITS
        digit = F.shiftright("hash", shift).bitwiseAND((1 << DIGIT_BITS) - 1)
        sums = inside.groupBy("held", "rest", "below", digit.alias("digit")).agg(
            F.sum("size").alias("filled"), F.count("*").alias("documents")
        )
        before = F.sum("filled").over(running) - F.col("filled")
        found = stored(
            sums.withColumn("before", before)
            .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("filled")))
            .select(
                "held", (F.col("rest") - F.col("before")).alias("rest"),
                (F.col("below") + F.shiftleft("digit", shift)).alias("below"), "filled", "documents",
            ),
            "mix-thresholds",
        )
        if not level or found.where("documents > 1").isEmpty():
            break
        # Only the documents of the bucket in which the target is met go on.
        boundary = F.col("source").eqNullSafe(F.col("held")) & (
            F.shiftright("hash", shift) == F.shiftright("below", shift)
        )
        cuts = checked_broadcast(found.select("held", "rest", "below"))
        inside = stored(inside.select("source", "size", "hash").join(cuts, boundary), "mix-boundary")
    # The last document is taken if that comes nearer to the target.
    nearer = F.when(F.col("rest") * 2 > F.col("filled"), 1 << shift).otherwise(0)
    return found.select("held", (F.col("below") + nearer).alias("below"))


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 1, out: str = "mix",
                id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``docs`` with a struct ``out`` of source_size, target and copies.

    ``copies`` says how often the mix takes the document: 0 for one that it
    leaves out or whose source has no weight. The same plan and seed always take
    the same documents. Rows with equal ids, NULL included, are taken together.
    """
    chosen = plan.select(
        F.col("source").alias("__source"),
        F.struct("source_size", "target", "rounds", "below").alias("__plan"),
    )
    extra = (document_hash(id_col, seed) < F.col("__plan.below")).cast("long")
    copies = F.coalesce(F.col("__plan.rounds") + extra, F.lit(0))
    joined = docs.join(
        checked_broadcast(chosen), F.col(f"`{source_col}`").eqNullSafe(F.col("__source")), "left"
    )
    mix = F.struct("__plan.source_size", "__plan.target", copies.alias("copies"))
    return joined.withColumn(out, mix).drop("__source", "__plan")


def mixture(docs: DataFrame, plan: DataFrame, seed: int = 1, **columns: str) -> DataFrame:
    """The mixed corpus: every document as often as the plan takes it."""
    counted = with_copies(docs, plan, seed, out="__mix", **columns)
    times = F.sequence(F.lit(1).cast("long"), F.col("__mix.copies"))
    return (
        counted.where("__mix.copies > 0").withColumn("__mix", F.explode(times)).drop("__mix")
    )
