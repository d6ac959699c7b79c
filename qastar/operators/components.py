"""Connected components of an edge list, as alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qastar.session import stored

# Far above what any graph needs: the number of rounds grows with the logarithm
# of the node count.
MAX_ROUNDS = 200


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component): the smallest node id each node can reach.

    Every round hangs each node's larger neighbours on its smallest neighbour
    (large star), then its smaller neighbours on their minimum (small star),
    and ends when the links no longer change: they then form one star around
    the smallest node of each component. Only links between different nodes
    count, so a node that appears in self-links alone gives no row; rows with a
    NULL end are ignored. Minimums are combined before each shuffle, so a hub
    sends one row per task.
    """
    a, b = F.col(f"`{src}`"), F.col(f"`{dst}`")
    links = stored(
        edges.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
        .distinct(),
        "components",
    )
    state = _fingerprint(links)
    for _ in range(MAX_ROUNDS):
        links = stored(_small_star(_large_star(links)), "components")
        previous, state = state, _fingerprint(links)
        if state == previous:
            roots = links.select(F.col("parent").alias("node")).distinct()
            return links.select("node", F.col("parent").alias("component")).unionByName(
                roots.select("node", F.col("node").alias("component"))
            )
    raise RuntimeError(f"components did not settle within {MAX_ROUNDS} rounds")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    smaller = links.groupBy("node").agg(F.min("parent").alias("least"))
    hung = links.join(smaller.withColumnRenamed("node", "parent"), "parent", "left")
    return hung.select("node", F.coalesce("least", "parent").alias("parent")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("parent").alias("least"))
    moved = (
        links.join(smallest, "node")
        .where(F.col("parent") != F.col("least"))
        .select(F.col("parent").alias("node"), F.col("least").alias("parent"))
    )
    return moved.unionByName(smallest.withColumnRenamed("least", "parent")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free sum of hashes: equal only for equal link sets."""
    hashed = F.xxhash64("node", "parent").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(hashed)).first())
