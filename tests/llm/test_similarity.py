"""SimHash groups, MinHash likeness and vector search against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from qastar.llm import minhash, simhash, vector_search


def brute_components(prints, reach):
    """Smallest id reachable from each id over links of at most ``reach`` bits."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= reach and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_simhash_components_match_brute_force(spark, odd_documents, no_documents):
    rng = random.Random(2)
    words = [f"w{n}" for n in range(400)]
    rows = []
    for i in range(120):
        text = rng.choices(words, k=120)
        rows.append((3 * i, " ".join(text)))
        if i % 3 == 0:
            text[rng.randrange(120)] = "changed"
            rows.append((3 * i + 1, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    expected = brute_components({i: p for i, (p, _) in got.items()}, simhash.MAX_BITS)
    assert {i: c for i, (_, c) in got.items()} == expected
    assert any(i != c for i, c in expected.items())
    odd = simhash.near_duplicates(odd_documents)
    assert odd.count() == odd_documents.count()
    assert {r.component_id for r in odd.where("fingerprint = repeat('0', 16)").collect()} == {2}
    assert simhash.near_duplicates(no_documents).count() == 0


def test_vantage_tree_brings_every_near_pair_together():
    rng = np.random.default_rng(4)
    values = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    near = values[:500] ^ (np.uint64(1) << rng.integers(0, 63, 500, dtype=np.uint64))
    every = np.concatenate([values, near])
    tree = simhash.VantageTree(values[:1000], 16, 3)
    leaves = tree.route(every)
    assert len(leaves) > 4
    together = {i for leaf in leaves for i in set(leaf.tolist()) if i < 500 and i + 3000 in set(leaf.tolist())}
    assert together == set(range(500))


@pytest.mark.parametrize("crowded", [1 << 16, 200])
def test_fingerprint_links_match_brute_force_in_groups_and_split_groups(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "LEAF_ROWS", 32)
    monkeypatch.setattr(simhash, "GROUP_ROWS", 100)
    monkeypatch.setattr(simhash, "CROWDED_ROWS", crowded)
    rng = np.random.default_rng(14)
    values = rng.integers(0, 1 << 63, 1500, dtype=np.uint64)
    for _ in range(3):  # chains of near copies, one to three bits apart
        near = values[:400].copy()
        for _ in range(rng.integers(1, 4)):
            near ^= np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64)
        values = np.concatenate([near, values])
    values[-300:] = values[-300:] & ~np.uint64(0xFFFF) | np.uint64(7)  # a hot block
    values = np.unique(values)
    label = np.arange(len(values))
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    while (new := np.where(close, label, len(values)).min(axis=1)).tolist() != label.tolist():
        label = new
    rows = [(b, i) for i, b in enumerate(values.view(np.int64).tolist())]
    links = simhash.near_links(spark.createDataFrame(rows, "bits long, first long"), 3)
    found = np.arange(len(values))
    pairs = [tuple(r) for r in links.collect()]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            if found[a] != found[b]:
                found[a] = found[b] = min(found[a], found[b])
                changed = True
    assert found.tolist() == label.tolist() and len(pairs) > 400


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or {tuple(words)}


def test_minhash_estimates_the_likeness_to_the_edited_text(spark, odd_documents, no_documents):
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randrange(20, 600))) for _ in range(60)]
    texts[7] = texts[3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = minhash.compare_with_edited(docs).orderBy("doc_id").collect()
    errors = []
    for i, row in enumerate(rows):
        half = len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + texts[(i + 1) % 60][:half]
        assert row.edited == edited
        a, b = shingles(texts[i]), shingles(edited)
        errors.append(row.near_edited - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.03 and np.abs(errors).max() < 0.2
    assert rows[3].print == rows[7].print
    assert minhash.compare_with_edited(odd_documents).count() == odd_documents.count()
    assert minhash.compare_with_edited(no_documents).count() == 0


def test_vector_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(3000, 24))
    points[100:130] = points[99]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    rows += [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24),
             (None, [1.0] * 24), (5080, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_search.nearest_neighbours(vectors, lambda i: i % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for q, ranked in found.items():
        scores = points @ points[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20].tolist()
        hits += len(set(best) & set(ranked.values()))
        assert sorted(ranked) == list(range(1, 21))
    assert hits / (20 * len(found)) >= 0.9
    few = vector_search.nearest_neighbours(vectors.where("vec_id < 5"), lambda i: i % 20 == 0)
    assert few.count() == 4
    assert vector_search.nearest_neighbours(vectors.where(F.lit(False)), lambda i: i % 20 == 0).count() == 0


def test_search_of_clustered_vectors_reads_few_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_ROWS", 64)
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(60, 16)) * 4
    points = centres[rng.integers(0, 60, 6000)] + rng.normal(size=(6000, 16)) * 0.3
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[0] = -points[1:].mean(axis=0) * 20  # far from all others, yet it has neighbours
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    reads, route = [], vector_search._route

    def counted(rows, index, *settings):
        routed = route(rows, index, *settings)
        if len(settings) > 3:
            lists = len(index.centres)
            reads.append(routed.count() / rows.count() / lists)
        return routed

    monkeypatch.setattr(vector_search, "_route", counted)
    found = {}
    for r in vector_search.nearest_neighbours(vectors, lambda i: i % 20 == 0).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    assert set(found) == set(range(0, 6000, 20)) and all(len(ids) == 20 for ids in found.values())
    hits = 0
    for q, ids in found.items():
        scores = points @ points[q]
        scores[q] = -np.inf
        hits += len(set(np.argsort(-scores)[:20].tolist()) & ids)
    assert hits / (20 * len(found)) >= 0.95
    assert len(reads) == 1 and reads[0] < 0.3


def test_vectors_are_not_copied_for_every_list_a_query_reads(spark):
    points = np.random.default_rng(3).normal(size=(600, 8))
    index = vector_search.Centroids(points, 200, np.linalg.norm(points, axis=1).max())
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, v array<double>")
    sizes = np.full(200, 3)
    read = vector_search._route(rows, index, 100.0, 200, 200, sizes, 10)
    assert read.columns == ["list", "vec_id"]
    assert read.distinct().count() == read.count() > 600 * 100
