"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.text import ensure_checkpoint_folder


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with ``least``: the smallest b of each a."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b), the smallest node it is connected with.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows, so every
    component becomes a star around its smallest node in a few rounds. All
    steps are grouped minima and joins, whose large keys Spark can split. Each
    round is checkpointed to the shared folder. Returns node and component;
    edges from a node to itself only name the node, repeated edges count once.
    """
    ensure_checkpoint_folder(edges.sparkSession)
    start = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    alone = start.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    edges, before = start.where("a <> b"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
        smaller = _least_neighbour(larger)
        edges = (
            smaller.select("a", F.col("least").alias("b"))
            .union(smaller.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
            .checkpoint()
        )
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres).union(alone).groupBy(
        "node"
    ).agg(F.min("component").alias("component"))
