"""Learning jobs with Spark ML: accepted-answer prediction, tag suggestion and
topic clusters.

Training and scoring are Spark ML pipelines over DataFrames; nothing is
collected to the driver except fitted model parameters, whose size is fixed
by the model settings (tree count and depth, vocabulary size, topic count).
"""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    Normalizer,
    RegexTokenizer,
    StandardScaler,
    StopWordsRemover,
    VectorAssembler,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qastar.functions import split_literal, trim_whitespace, utc_instant
from qastar.operators import top_per_group
from qastar.session import stored

TRAIN_BEFORE = datetime(2021, 1, 1, tzinfo=timezone.utc)
SCORE_UNTIL = datetime(2023, 1, 1, tzinfo=timezone.utc)
SEED = 7

# Words of titles and bodies: runs of letters, digits and the characters tag
# names use ('+', '#', '.', '-'), lower-cased.
WORD_PATTERN = r"[\p{L}\p{N}+#.\-]+"
# Questions without the tag that every word's vote counts besides its own, so that
# a word seen once or twice weighs little.
VOTE_PRIOR = 5
# Numbers that words are hashed to, and the tags and questions scored together.
WORD_FEATURES = 1 << 16
TAG_BLOCK, QUESTION_SLICE = 128, 20_000


def question_features(fact_questions: DataFrame, stg_questions: DataFrame) -> DataFrame:
    """Numeric features of each question; the accepted answer itself is never one."""
    texts = stg_questions.select(
        F.col("id").alias("question_id"),
        F.coalesce(F.length("body"), F.lit(0)).alias("body_chars"),
        F.coalesce(F.size(F.filter(split_literal("tags", "|"), lambda t: trim_whitespace(t) != "")), F.lit(0)).alias("tag_count"),
        F.coalesce(F.size(F.split("body", "<code>")) - 1, F.lit(0)).alias("code_blocks"),
    )
    numeric = ["score", "view_count", "answer_count", "comment_count", "favorite_count", "days_active"]
    facts = fact_questions.select(
        "question_id",
        "creation_date",
        "has_accepted_answer",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in numeric],
        F.col("days_active").isNull().cast("double").alias("no_activity_date"),
        (F.coalesce(F.col("answer_count"), F.lit(0)) > 0).cast("double").alias("has_answers"),
        F.log1p(F.greatest(F.coalesce(F.col("view_count"), F.lit(0)), F.lit(0))).alias("log_views"),
        F.coalesce(F.length("title"), F.lit(0)).cast("double").alias("title_chars"),
        F.col("owner_user_id").isNull().cast("double").alias("no_owner"),
        F.col("last_edit_date").isNotNull().cast("double").alias("edited"),
        F.hour("creation_date").cast("double").alias("hour"),
    )
    return facts.join(texts, "question_id", "left").na.fill(0)


FEATURES = [
    "has_answers", "answer_count", "score", "log_views", "comment_count", "days_active",
    "no_activity_date", "tag_count", "code_blocks", "edited", "no_owner",
]


def predict_accepted_answer(fact_questions: DataFrame, stg_questions: DataFrame) -> DataFrame:
    """Probability that a question created in 2021-2022 gets an accepted answer.

    A regularised logistic regression on standardised features is trained on
    the questions created before 2021, labelled by ``has_accepted_answer``;
    its fit is deterministic.
    """
    rows = question_features(fact_questions, stg_questions).withColumn(
        "label", F.col("has_accepted_answer").cast("double")
    )
    train = rows.where(F.col("creation_date") < utc_instant(TRAIN_BEFORE))
    test = rows.where(
        (F.col("creation_date") >= utc_instant(TRAIN_BEFORE))
        & (F.col("creation_date") < utc_instant(SCORE_UNTIL))
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(regParam=0.01, elasticNetParam=0.0, labelCol="label"),
        ]
    ).fit(train)
    # Scored by its coefficients alone: the model also holds its training summary, and
    # with it the session, which cannot be sent to tasks once a write has been observed.
    _, scaler, fitted = model.stages
    margin = F.lit(0.0)
    for name, deviation, weight in zip(FEATURES, scaler.std.toArray(), fitted.coefficients.toArray()):
        if deviation:
            margin += F.col(name) * F.lit(float(1 / deviation)) * F.lit(float(weight))
    margin += F.lit(fitted.intercept)
    return test.select("question_id", (1 / (1 + F.exp(-margin))).alias("probability"))


def question_words(stg_questions: DataFrame) -> DataFrame:
    """(question_id, words, features): distinct lower-cased words of title and body.

    HTML tags are removed. ``features`` are the words hashed to WORD_FEATURES numbers.
    """
    text = F.concat_ws(
        " ", F.coalesce("title", F.lit("")), F.regexp_replace(F.coalesce("body", F.lit("")), "<[^>]*>", " ")
    )
    pieces = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    words = F.array_distinct(
        F.filter(F.transform(pieces, lambda w: F.btrim(w, F.lit("."))), lambda w: w != F.lit(""))
    )
    hashed = F.transform("words", lambda w: F.pmod(F.xxhash64(w), F.lit(WORD_FEATURES)).cast("int"))
    return stg_questions.select(F.col("id").alias("question_id"), "creation_date", words.alias("words")).select(
        "question_id", "creation_date", "words", F.array_sort(F.array_distinct(hashed)).alias("features")
    )


def tag_votes(train: DataFrame, tagged_questions: DataFrame) -> DataFrame:
    """(tag_id, votes): per tag, the share of each feature's questions that carry it.

    Pairs are counted before they are shuffled; a tag has at most WORD_FEATURES votes.
    """
    totals = train.select(F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count(F.lit(1)).alias("total")
    )
    pairs = (
        train.select("question_id", "features")
        .join(tagged_questions.select("question_id", "tag_id"), "question_id")
        .select("tag_id", F.explode("features").alias("feature"))
        .groupBy("tag_id", "feature").agg(F.count(F.lit(1)).alias("n"))
    )
    # At most WORD_FEATURES rows are broadcast.
    return pairs.join(F.broadcast(totals), "feature").groupBy("tag_id").agg(
        F.collect_list("feature").alias("features"), F.collect_list(F.col("n") / (F.col("total") + VOTE_PRIOR)).alias("votes")
    )


def predict_question_tags(stg_questions: DataFrame, tagged_questions: DataFrame, k: int = 3) -> DataFrame:
    """Suggest ``k`` tags for each question created in 2021-2022 from its words.

    Learned from questions created before 2021: a word votes for a tag with the
    share of the questions holding it that carry the tag. A question's score
    for a tag is the sum of its words' votes. Tags whose name the question
    mentions come first, then the highest scores. Words are hashed to a fixed
    number of features, so questions are scored in slices against blocks of
    tags, and no common word gathers rows.
    """
    rows = stored(question_words(stg_questions), "question-words")
    created = F.col("creation_date")
    votes = tag_votes(rows.where(created < utc_instant(TRAIN_BEFORE)), tagged_questions)
    new = rows.where((created >= utc_instant(TRAIN_BEFORE)) & (created < utc_instant(SCORE_UNTIL)))
    known = tagged_questions.select("tag_id", "tag_name").distinct()
    tags = stored(known.join(votes, "tag_id", "left"), "tag-votes")
    blocks = tags.count() // TAG_BLOCK + 1
    slices = new.count() // QUESTION_SLICE + 1

    def part(key: str, parts: int):
        return F.pmod(F.xxhash64(key), F.lit(parts))

    def every(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))

    tags = tags.withColumn("block", part("tag_id", blocks)).withColumn("slice", every(slices))
    new = new.drop("creation_date").withColumn("slice", part("question_id", slices)).withColumn(
        "block", every(blocks)
    )

    def best(questions: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("tag_id", ignore_index=True)
        ids, names = block["tag_id"].to_numpy(), block["tag_name"].to_numpy()
        position = {name: at for at, name in enumerate(names)}
        weights = np.zeros((WORD_FEATURES, len(block)))
        for at, (features, shares) in enumerate(zip(block["features"], block["votes"])):
            if features is not None:
                weights[features, at] = shares
        found = []
        for question_id, words, features in zip(questions["question_id"], questions["words"], questions["features"]):
            scores = weights[features].sum(axis=0)
            mentioned = np.zeros(len(block), bool)
            mentioned[[position[w] for w in words if w in position]] = True
            for at in np.lexsort((ids, -scores, ~mentioned))[:k]:
                if mentioned[at] or scores[at] > 0:
                    found.append((question_id, ids[at], names[at], bool(mentioned[at]), scores[at]))
        return pd.DataFrame(found, columns=["question_id", "tag_id", "tag_name", "mentioned", "score"])

    scores = new.groupBy("block", "slice").cogroup(tags.groupBy("block", "slice")).applyInPandas(
        best, "question_id long, tag_id long, tag_name string, mentioned boolean, score double"
    )
    ranked = top_per_group(
        scores,
        ["question_id"],
        [F.col("mentioned").desc(), F.col("score").desc(), F.col("tag_id").asc()],
        k,
    )
    return ranked.select(
        "question_id", F.col("rank").cast("int").alias("rank"), "tag_id", "tag_name", "mentioned", "score"
    )


def question_topic_clusters(
    stg_questions: DataFrame, topics: int = 12, terms: int = 8
) -> DataFrame:
    """Topic of each question from the words of its title and body.

    Bisecting k-means over all questions, on hashed words weighted by inverse
    document frequency, so no word is left out. Output: question_id, topic and
    the topic's most telling words: those on many of its questions and few others.
    """
    text = stg_questions.select(
        F.col("id").alias("question_id"),
        F.concat_ws(
            " ",
            F.coalesce("title", F.lit("")),
            F.regexp_replace(F.coalesce("body", F.lit("")), "<[^>]*>", " "),
        ).alias("text"),
    )
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}+#]+"),
            StopWordsRemover(inputCol="tokens", outputCol="words"),
            HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 14, binary=True),
            IDF(inputCol="counts", outputCol="weighted"),
            Normalizer(inputCol="weighted", outputCol="features"),
            BisectingKMeans(k=topics, seed=SEED, distanceMeasure="cosine"),
        ]
    )
    grouped = stored(
        pipeline.fit(text).transform(text).select(
            "question_id", F.col("prediction").alias("topic"), "words"
        ),
        "topics",
    )
    on_topic = grouped.select("topic", F.explode(F.array_distinct("words")).alias("word")).groupBy(
        "topic", "word"
    ).agg(F.count(F.lit(1)).alias("n"))
    overall = on_topic.groupBy("word").agg(F.sum("n").alias("total"))
    telling = top_per_group(
        on_topic.join(overall, "word"),
        ["topic"],
        [(F.col("n") * F.col("n") / F.col("total")).desc(), F.col("word").asc()],
        terms,
    )
    # At most ``topics`` rows.
    named = telling.groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda t: t["word"])
        .alias("topic_terms")
    )
    return grouped.join(F.broadcast(named), "topic", "left").select(
        "question_id", "topic", F.coalesce("topic_terms", F.array().cast("array<string>")).alias("topic_terms")
    )
