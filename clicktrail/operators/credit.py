"""Credit for purchases, shared among the products that lead to them.

Each category is a Markov chain over its products: a session moves from one
product to the next until it ends, bought or not. A product's purchase chance
is the probability that the chain, from there, ends in a purchase.

The chances solve a linear system with one unknown per product. It is solved
by joins: multiplying a vector with the chain's steps is one join and one
grouped sum. A round takes a few such products of what is still wrong and
adds the combination of them that leaves the least error, which needs far
fewer steps than following the chain where sessions are long.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.schema import EVENT_COLUMNS, validate_events
from clicktrail.operators.graph import keep_links
from clicktrail.operators.products import session_steps
from clicktrail.operators.sessions import DEFAULT_GAP_SECONDS


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _best_weights(products: pd.Series, right: pd.Series) -> pd.Series:
    """For each category, the weights of its corrections that leave the least squared error.

    Weights of one would follow the chain; they are kept where rounding makes
    the solved ones no better, so that no round does worse than that.
    """

    def solve(gram: np.ndarray, g: np.ndarray) -> np.ndarray:
        gram = np.asarray(gram).reshape(len(g), len(g))
        size = np.sqrt(gram.diagonal())
        size = np.where(size > 0, size, 1.0)
        solved = np.linalg.lstsq(gram / np.outer(size, size), g / size, rcond=1e-14)[0] / size
        return min(solved, np.ones(len(g)), key=lambda c: c @ gram @ c - 2 * (c @ g))

    return pd.Series([solve(a, b) for a, b in zip(products, right)], dtype=object)


def _solve_chances(links: DataFrame, products: DataFrame, depth: int, tolerance: float, max_rounds: int) -> DataFrame:
    """``products`` (category, product, visits, exit) with ``chance`` = exit + the shares of the next products' chances."""
    own = products.select("category", "product", F.col("product").alias("next"), F.lit(None).cast("double").alias("share"))
    links, handed = keep_links(links.unionByName(own), ["category", "next"], ["category", "product"], products.count())

    def follow(state: DataFrame, value: str, name: str) -> DataFrame:
        # The row that links a product with itself hands on what is known of it.
        known = [c for c in state.columns if c not in ("category", "product")]
        return (
            links.join(handed(state.withColumnRenamed("product", "next")), ["category", "next"])
            .groupBy("category", "product")
            .agg(
                *[F.max(F.when(F.col("share").isNull(), F.col(c))).alias(c) for c in known],
                F.coalesce(F.sum(F.col("share") * F.col(value)), F.lit(0.0)).alias(name),
            )
        )

    state = products.withColumn("chance", F.col("exit"))
    for _ in range(max_rounds):
        state = follow(state, "chance", "v0").withColumn("v0", F.col("exit") + F.col("v0") - F.col("chance"))
        for i in range(depth):
            state = follow(state, f"v{i}", f"v{i + 1}")
        state = state.checkpoint()
        wrong = state.agg(F.max(F.abs("v0"))).first()[0]
        if wrong is None or wrong <= tolerance:
            links.unpersist()
            return state.select("category", "product", "visits", "exit", "chance")
        change = [F.col(f"v{i}") - F.col(f"v{i + 1}") for i in range(depth)]
        weights = state.groupBy("category").agg(
            F.array(*[F.sum(F.col("visits") * a * b) for a in change for b in change]).alias("products"),
            F.array(*[F.sum(F.col("visits") * a * F.col("v0")) for a in change]).alias("right"),
        ).select("category", _best_weights("products", "right").alias("weights"))
        better = sum((F.col("weights")[i] * F.col(f"v{i}") for i in range(depth)), F.col("chance"))
        state = state.join(weights, "category").select("category", "product", "visits", "exit", better.alias("chance"))
    links.unpersist()
    raise RuntimeError(f"purchase chances are still off by {wrong} after {max_rounds} rounds")


def purchase_credit(
    events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, depth: int = 10, tolerance: float = 1e-11, max_rounds: int = 100
) -> DataFrame:
    """Per category and product: visits, purchaseChance and credit.

    Sessions are those of events with a category, user and time, repeated
    rows taken once. ``visits`` counts a product's rows, and ``credit`` is
    visits times purchaseChance, scaled so that a category's credits sum to
    its sessions with a purchase and a product. Rounds go on until no chance
    differs by more than ``tolerance`` from what its next steps make it; an
    error is raised if ``max_rounds`` do not get there. What is iterated on is
    the size of the catalogue and its observed steps, not of the events.
    """
    validate_events(events)
    known = events.select(*EVENT_COLUMNS).dropna(subset=["category", "userId", "eventTime"])
    steps = (
        session_steps(known, gap_seconds, distinct=True)
        .groupBy("category", "fromProduct", "toProduct")
        .agg(F.count("*").alias("n"), F.count_if(F.col("bought") & F.col("toProduct").isNull()).alias("bought"))
        .withColumnRenamed("fromProduct", "product")
        .checkpoint()
    )
    visits = steps.groupBy("category", "product").agg(F.sum("n").alias("visits"), F.sum("bought").alias("bought"))
    links = steps.dropna(subset=["toProduct"]).join(visits.drop("bought"), ["category", "product"]).select(
        "category", "product", F.col("toProduct").alias("next"), (F.col("n") / F.col("visits")).alias("share")
    )
    products = visits.select("category", "product", "visits", (F.col("bought") / F.col("visits")).alias("exit"))
    solved = _solve_chances(links, products, depth, tolerance, max_rounds)
    category = Window.partitionBy("category")
    chance = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("chance")))
    earned = F.col("visits") * F.col("purchaseChance")
    bought = F.round(F.sum(F.col("visits") * F.col("exit")).over(category))
    return solved.withColumn("purchaseChance", chance).select(
        "category", "product", "visits", "purchaseChance",
        F.when(bought > 0, earned * bought / F.sum(earned).over(category)).otherwise(0.0).alias("credit"),
    )
