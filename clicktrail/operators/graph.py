"""Product co-occurrence mining and importance scores over within-session moves."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.schema import validate_events
from clicktrail.operators.products import product_transitions, session_baskets
from clicktrail.operators.sessions import DEFAULT_GAP_SECONDS, session_table


def frequent_product_sets(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    min_support: float = 0.001,
    min_count: int = 10,
) -> DataFrame:
    """Product sets held by at least max(min_support * sessions, min_count) session baskets.

    A basket is the set of distinct non-NULL products of a session (pairs
    with non-NULL keys; empty baskets count in the total). Mining is Spark
    ML's parallel FP-growth, which partitions the conditional pattern trees
    by item across the cluster. Baskets are checkpointed once, since the
    count and the mining both pass over them. Columns: items (sorted), freq.
    """
    from pyspark.ml.fpm import FPGrowth

    validate_events(events)
    keyed = events.dropna(subset=["userId", "category"])
    sessions = session_table(keyed, gap_seconds).select("userId", "category", "ordinal")
    items = session_baskets(events, gap_seconds)
    baskets = (
        sessions.join(items, ["userId", "category", "ordinal"], "left")
        .groupBy("userId", "category", "ordinal")
        .agg(F.collect_set("product").alias("items"))
        .checkpoint()
    )
    total = baskets.count()
    if total == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, freq long")
    threshold = max(min_support * total, float(min_count))
    model = FPGrowth(itemsCol="items", minSupport=threshold / total * (1 - 1e-9), minConfidence=1.0).fit(baskets)
    return model.freqItemsets.filter(F.col("freq") >= F.lit(threshold)).select(
        F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq")
    )


# Up to this many products, their values are sent whole to every task that follows links.
_BROADCAST_PRODUCTS = 1_000_000
_LINKS_PER_PART = 1_000_000


def keep_links(links: DataFrame, source: list[str], target: list[str], products: int):
    """Persist ``links`` laid out so that following them, however often, shuffles none of them.

    A round of following joins the links with a value for each ``source`` and
    sums them for each ``target``. Returns the links and a function to pass the
    values through before the join. Where values are few they travel to the
    links, which lie by target; else both lie by source, and sums are shuffled.
    """
    few = products <= _BROADCAST_PRODUCTS
    parts = max(links.sparkSession.sparkContext.defaultParallelism, links.count() // _LINKS_PER_PART)
    kept = links.repartition(parts, *(target if few else source)).persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()  # later plans know how the links lie only once they are there
    return kept, F.broadcast if few else lambda values: values


def product_transition_rank(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    damping: float = 0.85,
    max_iterations: int = 200,
    tolerance: float = 1e-5,
    checkpoint_every: int = 10,
) -> DataFrame:
    """PageRank of products in the graph of within-session product moves.

    Edge weight u -> v is the number of moves from u to v in any category. A
    product without out-edges spreads its score evenly over all products. As
    jumps do too, that only scales all scores alike, so it is left to the
    scaling at the end. One iteration is a join of the scores with the edges
    and one aggregation per target. Scores are checkpointed to the session's
    checkpoint folder every ``checkpoint_every`` iterations, which cuts the
    lineage, and compared with those one iteration before.
    Iteration stops once no score moves by more than ``tolerance`` of its
    value; if ``max_iterations`` do not get there, an error is raised rather
    than returning unsettled scores. Columns: product, score (scores sum to 1).
    """
    validate_events(events)
    nodes = events.filter(F.col("product").isNotNull()).select("product").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return events.sparkSession.createDataFrame([], "product string, score double")
    moves = product_transitions(events, gap_seconds).groupBy("fromProduct", "toProduct").agg(F.sum("transitions").alias("w")).checkpoint()
    out = moves.groupBy("fromProduct").agg(F.sum("w").alias("out"))
    edges = moves.join(out, "fromProduct").select(
        F.col("fromProduct").alias("product"), F.col("toProduct").alias("target"), (F.col("w") / F.col("out")).alias("share")
    )
    # The row that links a product with itself hands on its last score.
    own = nodes.select("product", F.col("product").alias("target"), F.lit(None).cast("double").alias("share"))
    edges, handed = keep_links(edges.unionByName(own), ["product"], ["target"], n)
    ranks = nodes.withColumn("score", F.lit(1 / (1 - damping)))
    for done in range(0, max_iterations, checkpoint_every):
        for _ in range(min(checkpoint_every, max_iterations - done)):
            ranks = (
                edges.join(handed(ranks.select("product", "score")), "product")
                .groupBy(F.col("target").alias("product"))
                .agg(
                    (F.lit(1.0) + F.lit(damping) * F.coalesce(F.sum(F.col("score") * F.col("share")), F.lit(0.0))).alias("score"),
                    F.max(F.when(F.col("share").isNull(), F.col("score"))).alias("before"),
                )
            )
        ranks = ranks.checkpoint()
        ratio = F.col("before") / F.col("score")
        total, before, least, most = ranks.agg(F.sum("score"), F.sum("before"), F.min(ratio), F.max(ratio)).first()
        moved = max(abs(1 - r * total / before) for r in (least, most))
        if moved < tolerance:
            edges.unpersist()
            return ranks.select("product", (F.col("score") / F.lit(total)).alias("score"))
    edges.unpersist()
    raise RuntimeError(f"product scores still move by {moved} of their value after {max_iterations} iterations")
