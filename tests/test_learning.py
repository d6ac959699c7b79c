"""Learning jobs on held-out questions."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from qastar import runners
from qastar.plans import answerers
from qastar.plans.star import Star
from tests.conftest import data_dir


def test_accepted_answer_auc_and_determinism(spark):
    source = data_dir("sf0.01")
    star = Star(spark, source)
    scored = runners.predict_accepted_answer(spark, source)
    labelled = scored.join(
        star.fact_questions.select("question_id", F.col("has_accepted_answer").cast("double").alias("label")),
        "question_id",
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.65
    expected = star.fact_questions.where(
        (F.year("creation_date") >= 2021) & (F.year("creation_date") <= 2022)
    ).count()
    assert scored.count() == expected
    again = runners.predict_accepted_answer(spark, source)
    assert sorted(scored.collect()) == sorted(again.collect())


def test_questions_are_scored_after_an_observed_job(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    scored = runners.predict_accepted_answer(spark, data_dir("sf0.001")).collect()
    assert scored and all(0 <= r["probability"] <= 1 for r in scored)


def test_tag_suggestions_beat_popularity(spark):
    source = data_dir("sf0.01")
    star = Star(spark, source)
    suggested = runners.predict_question_tags(spark, source)
    actual = star.tagged_questions.select("question_id", "tag_id")
    hits = suggested.join(actual, ["question_id", "tag_id"]).count()
    precision = hits / max(suggested.count(), 1)
    popular = [
        r["tag_id"]
        for r in star.tagged_questions.where(F.year("creation_date") < 2021)
        .groupBy("tag_id").count().orderBy(F.desc("count"), "tag_id").limit(3).collect()
    ]
    new_ids = suggested.select("question_id").distinct()
    baseline_hits = actual.join(new_ids, "question_id").where(F.col("tag_id").isin(popular)).count()
    baseline = baseline_hits / max(new_ids.count() * 3, 1)
    assert precision > baseline


def test_every_question_gets_one_topic(spark):
    source = data_dir("sf0.001")
    topics = runners.question_topic_clusters(spark, source)
    stg = Star(spark, source).stg_questions
    assert topics.count() == stg.count()
    assert topics.select("question_id").distinct().count() == stg.count()
    assert topics.where(F.size("topic_terms") == 0).count() == 0
    largest = topics.groupBy("topic").count().agg(F.max("count")).first()[0]
    assert largest < stg.count() / 2


def test_answerers_are_found_by_tag_and_by_asker(spark):
    """Made-up users: each tag has its own experts, and one user answers everything."""
    rows, answers = [], []
    for n in range(900):
        year, tag, asker = 2014 + n // 100, n % 30, 5000 + n % 50
        rows.append((n, asker, f"{year}-05-{1 + n % 28:02d}", tag))
        answers.append((2 * n, n, 100 + tag, f"{year}-06-01"))
        answers.append((2 * n + 1, n, 1 if n % 3 == 0 else 1000 + n % 400, f"{year}-06-02"))
    posts = spark.createDataFrame(rows, "question_id long, owner_user_id long, day string, tag_id long")
    posts = posts.withColumn("creation_date", F.to_timestamp("day"))
    given = spark.createDataFrame(answers + answers[:50], "answer_id long, question_id long, owner_user_id long, day string")
    given = given.withColumn("creation_date", F.to_timestamp("day"))
    named = answerers.recommend_answerers(posts, given, posts.select("question_id", "tag_id"))
    found = {}
    for r in named.collect():
        found.setdefault(r.question_id, {})[r.rank] = r.user_id
    assert set(found) == {n for n, _, day, _ in rows if day[:4] in ("2021", "2022")}
    assert all(100 + n % 30 in ranked.values() for n, ranked in found.items())
    assert all(sorted(ranked) == list(range(1, 11)) and len(set(ranked.values())) == 10 for ranked in found.values())
    few = answerers.recommend_answerers(
        posts.withColumn("owner_user_id", F.lit(1).cast("long")), given.where("owner_user_id < 103"),
        posts.select("question_id", "tag_id").where(F.lit(False)),
    )
    assert {r.user_id for r in few.collect()} == {100, 101, 102}
    assert answerers.recommend_answerers(posts, given.where(F.lit(False)), posts.select("question_id", "tag_id")).count() == 0


def test_answerer_recommendations_hit_and_repeat(spark):
    source = data_dir("sf0.01")
    star, named = Star(spark, source), runners.recommend_answerers(spark, source)
    asked = star.fact_questions.select("question_id", F.col("owner_user_id").alias("asker"))
    given = star.fact_answers.select("question_id", F.col("owner_user_id").alias("user_id"), "creation_date", "answer_id")
    others = given.join(asked, "question_id").where("user_id <> asker OR asker IS NULL").where("user_id IS NOT NULL")
    popular = given.where("creation_date < '2021-01-01'").groupBy("user_id").agg(F.countDistinct("answer_id").alias("n"))
    busiest = [r.user_id for r in popular.where("user_id IS NOT NULL").orderBy(F.desc("n"), "user_id").limit(10).collect()]
    new = others.join(named.select("question_id").distinct(), "question_id", "left_semi")
    hits = new.join(named, ["question_id", "user_id"]).select("question_id").distinct().count()
    baseline = new.where(F.col("user_id").isin(busiest)).select("question_id").distinct().count()
    assert hits >= 0.8 * baseline > 0
    assert sorted(named.collect()) == sorted(runners.recommend_answerers(spark, source).collect())
