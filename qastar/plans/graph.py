"""Graph jobs over who answers whose questions: PageRank and connected
communities, as iterated DataFrame joins and aggregations.

Each iteration is one join of the edge list with the current node values and
one aggregation by destination, combined map-side, so a hot user adds one
partial row per task. Iterations are checkpointed to the session's shared
checkpoint folder, which cuts the lineage and lets a lost executor be replaced
without recomputing earlier iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qastar.operators.components import connected_components
from qastar.plans.engagement import distinct_answers
from qastar.session import shared_dir

DAMPING = 0.85
# Iteration stops once no rank moves by more than this share of its value;
# the remaining distance to the fixed point is then about 6 times smaller
# than the stated 1e-4 relative tolerance.
RANK_TOLERANCE = 1e-6
MAX_RANK_ITERATIONS = 500


def answer_edges(fact_questions: DataFrame, fact_answers: DataFrame) -> DataFrame:
    """(asker, answerer, weight): distinct answers to other users' questions."""
    questions = fact_questions.select("question_id", F.col("owner_user_id").alias("asker"))
    answers = distinct_answers(fact_answers).select(
        "question_id", F.col("owner_user_id").alias("answerer")
    )
    pairs = answers.join(questions, "question_id", "inner").where(
        F.col("asker").isNotNull()
        & F.col("answerer").isNotNull()
        & (F.col("asker") != F.col("answerer"))
    )
    return pairs.groupBy("asker", "answerer").agg(F.count(F.lit(1)).alias("weight"))


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def answerer_rank(fact_questions: DataFrame, fact_answers: DataFrame) -> DataFrame:
    """PageRank over asker -> answerer edges, damping 0.85, dangling mass spread evenly."""
    spark = fact_questions.sparkSession
    shared_dir(spark)
    edges = answer_edges(fact_questions, fact_answers)
    out_weight = edges.groupBy("asker").agg(F.sum("weight").alias("out_weight"))
    links = _checkpointed(
        edges.join(out_weight, "asker").select(
            F.col("asker").alias("src"),
            F.col("answerer").alias("dst"),
            (F.col("weight") / F.col("out_weight")).alias("share"),
        )
    )
    nodes = (
        links.select(F.col("src").alias("node"))
        .union(links.select(F.col("dst").alias("node")))
        .distinct()
    )
    has_out = out_weight.select(F.col("asker").alias("node"), F.lit(False).alias("dangling"))
    nodes = _checkpointed(
        nodes.join(has_out, "node", "left").select(
            "node", F.coalesce("dangling", F.lit(True)).alias("dangling")
        )
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("user_id"), F.lit(0.0).alias("rank"))
    ranks = _checkpointed(nodes.withColumn("rank", F.lit(1.0 / n)))
    for _ in range(MAX_RANK_ITERATIONS):
        dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
        incoming = (
            links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("incoming"))
        )
        base = (1.0 - DAMPING) / n + DAMPING * dangling_mass / n
        updated = _checkpointed(
            ranks.join(incoming, "node", "left").select(
                "node",
                "dangling",
                (F.lit(base) + F.lit(DAMPING) * F.coalesce("incoming", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("previous"),
            )
        )
        change = updated.agg(
            F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank"))
        ).first()[0]
        ranks = updated.drop("previous")
        if change is not None and change < RANK_TOLERANCE:
            return ranks.select(F.col("node").alias("user_id"), "rank")
    raise RuntimeError(f"ranks did not settle within {MAX_RANK_ITERATIONS} rounds")


def user_interaction_components(fact_questions: DataFrame, fact_answers: DataFrame) -> DataFrame:
    """Connected communities of users linked by answering each other's questions.

    ``component_id`` is the smallest user id of the community.
    """
    edges = answer_edges(fact_questions, fact_answers)
    found = connected_components(edges, "asker", "answerer")
    return found.select(F.col("node").alias("user_id"), F.col("component").alias("component_id"))
