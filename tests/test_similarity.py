"""Near-duplicate titles against a brute-force comparison of all pairs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from qastar import runners
from qastar.functions import WHITESPACE
from qastar.plans import similarity
from qastar.plans.similarity import title_word_sets
from qastar.plans.star import Star
from tests.conftest import data_dir


def words(title):
    for c in WHITESPACE:
        title = title.replace(c, " ")
    return {w.strip("?") for w in title.casefold().split(" ")} - {""}


def brute_force(titles):
    sets = {qid: words(t) for qid, t in titles if t is not None}
    sets = {q: s for q, s in sets.items() if s}
    out = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        j = len(sa & sb) / len(sa | sb)
        if len(sa & sb) * 10 >= 7 * len(sa | sb):
            out[(a, b)] = j
    return out


def test_word_sets_fold_case_and_question_marks(spark):
    # Made-up titles for the test.
    df = spark.createDataFrame(
        [(1, "Why  STRASSE?"), (2, "why straße ?"), (3, "???"), (4, None)],
        "id bigint, title string",
    )
    got = {r["question_id"]: r["words"] for r in title_word_sets(df).collect()}
    assert got == {1: ["strasse", "why"], 2: ["strasse", "why"]}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_all_pairs(spark, scale):
    source = data_dir(scale)
    stg = Star(spark, source).stg_questions
    expected = brute_force([(r["id"], r["title"]) for r in stg.select("id", "title").collect()])
    got = runners.near_duplicate_questions(spark, source).toPandas()
    pairs = {(a, b): s for a, b, s in zip(got["question_id_a"], got["question_id_b"], got["similarity"])}
    assert len(pairs) == len(got)
    assert set(pairs) == set(expected)
    for key, s in pairs.items():
        assert abs(s - expected[key]) < 1e-12


def test_titles_of_all_lengths_are_found(spark):
    """Made-up titles of 1 to 90 words, some of them changed copies."""
    rng = random.Random(4)
    vocabulary = [f"w{n}" for n in range(300)]
    titles = []
    for size in [*range(1, 91), *range(1, 12)] * 2:
        words_of = rng.sample(vocabulary, size)
        titles.append(words_of)
        for share in (0.1, 0.2, 0.3):
            kept = words_of[: size - int(size * share)]
            titles.append(kept + rng.sample(vocabulary, rng.randint(0, int(size * share))))
    rows = [(n, " ".join(title)) for n, title in enumerate(titles)]
    stg = spark.createDataFrame(rows, "id bigint, title string")
    got = {(r[0], r[1]): r[2] for r in similarity.near_duplicate_questions(stg).collect()}
    assert got == pytest.approx(brute_force(rows))


def test_common_words_alone_make_no_candidates(spark):
    """Made-up titles of ten words out of forty share many words, but few are alike."""
    rng = random.Random(6)
    sets = [(n, 10, rng.sample(range(40), 10)) for n in range(400)]
    sets = [(n, size, [f"{w:02d}" for w in sorted(words)]) for n, size, words in sets]
    rows = spark.createDataFrame(sets, "id bigint, size int, words array<string>")
    a, b = (
        rows.select(F.col("id").alias(name), F.explode(similarity._join_keys(F.col("words"), F.col("size"), smaller)).alias("key"))
        for name, smaller in (("a", True), ("b", False))
    )
    met = a.join(b, "key").where("a < b").select("a", "b").distinct().count()
    assert met < 0.15 * 400 * 399 / 2
