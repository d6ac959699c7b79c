"""Source mixing, importance resampling and hard negatives against plain Python."""

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from qastar.llm import mixing, negatives, resampling


def brute_targets(sizes, weights, share, most):
    """Share the budget by weight; hand on what a full source cannot take, until none is over."""
    budget, target, open_ones = share * sum(sizes.values()), {}, set(sizes)
    while open_ones:
        total = sum(weights[s] for s in open_ones)
        over = {s for s in open_ones if budget * weights[s] / total > most * sizes[s]}
        if not over:
            return target | {s: budget * weights[s] / total for s in open_ones}
        target |= {s: most * sizes[s] for s in over}
        budget -= sum(most * sizes[s] for s in over)
        open_ones -= over
    return target


def test_mix_meets_its_targets(spark, odd_documents, no_documents):
    rng = np.random.default_rng(1)
    weights = {"hot": 1, "small": 5, "middle": 2, None: 3}
    names = rng.choice(["hot", "small", "middle", None], 4000, p=[0.8, 0.02, 0.1, 0.08])
    rows = [(i, s, " w" * int(n) + "\x0b") for i, (s, n) in enumerate(zip(names, rng.integers(0, 40, 4000)))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    table = spark.createDataFrame(list(weights.items()), "source string, weight int")
    plan = mixing.plan_mix(docs, table, share=1.5, most=2.0)
    taken, sizes, largest = Counter(), Counter(), Counter()
    got = mixing.with_copies(docs, plan).collect()
    for r in got:
        size = len(r.text.split())
        sizes[r.source] += size
        taken[r.source] += size * r.mix.copies
        largest[r.source] = max(largest[r.source], size)
        assert 0 <= r.mix.copies <= 2
    expected = brute_targets(sizes, weights, 1.5, 2.0)
    assert len(got) == 4000 and expected["small"] == 2 * sizes["small"]
    for r in plan.collect():
        assert r.source_size == sizes[r.source]
        assert math.isclose(r.target, expected[r.source])
        assert abs(taken[r.source] - r.target) <= largest[r.source] / 2
    assert mixing.mixture(docs, plan).count() == sum(r.mix.copies for r in got)
    # A larger budget takes everything that a smaller one takes.
    more = mixing.with_copies(docs, mixing.plan_mix(docs, table, share=1.7, most=2.0))
    larger = {r.doc_id: r.mix.copies for r in more.collect() if r.source == "hot"}
    assert all(larger[r.doc_id] >= r.mix.copies for r in got if r.source == "hot")
    odd = mixing.with_copies(odd_documents, mixing.plan_mix(odd_documents, table))
    assert odd.count() == odd_documents.count() and odd.columns == [*odd_documents.columns, "mix"]
    assert mixing.plan_mix(no_documents, table).count() == 0
    assert mixing.with_copies(docs, mixing.plan_mix(no_documents, table)).where("mix.copies > 0").count() == 0


def test_word_count_splits_at_ascii_white_space_only(spark):
    texts = ["", " \n", "a", " a\tb\x0bc ", "a b c", "w$1 \\ w", None, "x " * 50_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r[0] for r in df.select(mixing.word_count(F.col("text"))).collect()]
    assert got == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def plain_features(text, run_words):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + n]) for n in range(1, run_words + 1) for i in range(len(words) - n + 1)]


def test_resampling_ranks_equal_a_plain_sort(spark, odd_documents, no_documents):
    rng = np.random.default_rng(3)
    words = ["Alpha", "beta-7", "ÉTÉ", "漢字", "don't", "x", "Omega9"]
    rows = [(int(i) - 500, " ".join(rng.choice(words, rng.integers(0, 50)))) for i in rng.permutation(1500) * 7]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = ["alpha alpha beta", "omega9 été ÉTÉ", None]
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    got = {r.doc_id: r for r in resampling.resample(docs, target, run_words=2, buckets=50).collect()}
    bags = {i: [crc32(f.encode()) % 50 for f in plain_features(t, 2)[1]] for i, t in rows}
    s = Counter(b for bag in bags.values() for b in bag)
    t = Counter(crc32(f.encode()) % 50 for text in wanted for f in plain_features(text, 2)[1])
    ratio = lambda b: (t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50))
    weights = {i: sum(math.floor(1000 * math.log(ratio(b))) for b in bag) for i, bag in bags.items()}
    assert {i: r.weight for i, r in got.items()} == weights
    able = [i for i, text in rows if len(plain_features(text, 1)[0]) >= 20]
    order = sorted(able, key=lambda i: (-got[i].score, i))
    drawn = order[:len(able) // 10]
    assert {i: r.rank for i, r in got.items() if r.rank} == {i: n + 1 for n, i in enumerate(drawn)}
    odd = resampling.resample(odd_documents, target, percent=100).collect()
    assert len(odd) == odd_documents.count() and [r.doc_id for r in odd if r.rank] == [6]
    assert resampling.resample(no_documents, target).count() == 0
    assert resampling.resample(docs, no_documents).where("rank = 1").count() == 1


def test_radix_places_order_any_keys(spark):
    rng = np.random.default_rng(5)
    high = rng.integers(0, 1 << 40, 5000) * rng.integers(0, 2, 5000)
    low = rng.integers(-(1 << 63), (1 << 63) - 1, 5000)
    low[:100] = low[0]
    high[:100] = 7
    keys = spark.createDataFrame([(i, int(h), int(k)) for i, (h, k) in enumerate(zip(high, low))], "row long, high long, low long")
    got = {r.row: r.place for r in resampling.radix_places(keys.repartition(5), 5000).collect()}
    order = np.lexsort((np.arange(5000), low.view(np.uint64), high))
    assert got == {int(row): place for place, row in enumerate(order)}
    equal = keys.withColumn("high", F.lit(0).cast("long")).withColumn("low", F.lit(0).cast("long"))
    assert sorted(r.place for r in resampling.radix_places(equal, 5000).collect()) == list(range(5000))


def brute_negatives(ids, labels, vectors, anchors):
    rows = set()
    for a in anchors:
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            near = [i for i in order if labels[i] != labels[a]
                    and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            rows |= {(ids[a], ids[p], n + 1, ids[i], scores[p], scores[i]) for n, i in enumerate(near)}
    return {tuple(map(int, row)) for row in rows}


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 300)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(9)
    points = rng.normal(size=(1500, 6)) * 0.3
    points[200:240] = points[199]  # ties
    labels = rng.choice(4, 1500, p=[0.7, 0.1, 0.1, 0.1])
    rows = [(i, int(k), v.tolist()) for i, (k, v) in enumerate(zip(labels, points))]
    odd = [(2000, None, [1.0] * 6), (2010, 1, None), (2020, 1, [float("nan")] * 6), (2030, 1, [None] * 6),
           (None, 1, [1.0] * 6), (2040, 1, [1.0]), rows[40], rows[41]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")
    whole = negatives.whole_vectors(table.withColumn("block", F.lit("clash")))
    got = negatives.hard_negatives(whole, lambda i: i % 20 == 0)
    found = [tuple(r) for r in got.collect()]
    vectors = np.floor(256 * points).astype(np.int64)
    expected = brute_negatives(np.arange(1500), labels, vectors, range(0, 1500, 20))
    assert len(found) == len(expected) and set(found) == expected
    assert negatives.hard_negatives(whole.where(F.lit(False)), lambda i: i % 20 == 0).count() == 0


def test_sorted_lists_stop_before_reading_everything():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-500, 500, (8000, 2))
    lists = negatives.SortedLists(np.arange(8000), np.zeros(8000), vectors)
    anchor = np.array([3, -1])
    best = lambda positions, scores: np.sort(scores)[-5] if len(scores) >= 5 else -(10**9)
    positions, scores = lists.read(anchor, best)
    assert len(positions) < 2000
    assert sorted(scores)[-5:] == sorted(vectors @ anchor)[-5:]
