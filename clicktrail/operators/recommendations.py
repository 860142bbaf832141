"""Product recommendations, learned from what users find next.

A user finds a product at their first event on it. The model ranks, for each
category, the products that users found next after one of that category, and
all products by how many users found them. A user gets the first products of
the list of the category where they last found something that they do not
have yet, then those of the overall list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.schema import validate_events


def product_finds(events: DataFrame) -> DataFrame:
    """One row per user and product: userId, product, number, after and heldBack.

    ``number`` counts a user's finds from 1 in order of time, then product,
    and ``after`` is the category of the find before. ``heldBack`` marks the
    last find of each user with two or more: it is kept from the model to
    judge the recommendations. Events without user, product or time are left
    out. A user's window holds one row per product, never one per event.
    """
    validate_events(events)
    order = Window.partitionBy("userId").orderBy("found", "product")
    return (
        events.dropna(subset=["userId", "product", "eventTime"])
        .groupBy("userId", "product")
        .agg(F.min(F.struct("eventTime", "category")).alias("__first"))
        .select("userId", "product", F.col("__first.eventTime").alias("found"), "__first.category")
        .select(
            "userId", "product", F.row_number().over(order).alias("number"), F.lag("category").over(order).alias("after"),
            (F.lead("product").over(order).isNull() & F.lag("product").over(order).isNotNull()).alias("heldBack"),
        )
    )


def learn_next_products(finds: DataFrame) -> DataFrame:
    """The model: ranked products per category found ``after``, and over all (``after`` NULL).

    Learned from all finds that are not held back. Its size is that of the
    catalogue times the categories, whatever the number of users.
    """
    history = finds.filter(~F.col("heldBack"))
    users = history.filter(F.col("after").isNotNull()).groupBy("after", "product").agg(F.count("*").alias("users"))
    overall = history.groupBy("product").agg(F.count("*").alias("users")).withColumn("after", F.lit(None).cast("string"))
    best_first = Window.partitionBy("after").orderBy(F.desc("users"), "product")
    return users.unionByName(overall).withColumn("rank", F.row_number().over(best_first))


def recommend_products(finds: DataFrame, model: DataFrame, n: int = 10) -> DataFrame:
    """``n`` new products for each user with a product held back, as userId, rank and product.

    A user with k products finds n new ones among the first k + n of a list,
    so only those are looked at, however long the lists are. Fewer than ``n``
    come back only where the overall list has no more. Users are gathered
    into one row each, with the products they have, and the lists go to them:
    together these are no larger than the model.
    """
    ranked = F.array_sort(F.collect_list(F.struct("rank", "product")))
    lists = model.groupBy("after").agg(F.transform(ranked, lambda x: x["product"]).alias("list"))
    near = F.broadcast(lists.filter(F.col("after").isNotNull()).withColumnRenamed("list", "near"))
    popular = F.broadcast(lists.filter(F.col("after").isNull()).select(F.col("list").alias("popular")))
    held = F.col("heldBack")
    users = finds.groupBy("userId").agg(
        F.collect_list(F.when(~held, F.col("product"))).alias("own"), F.max(F.when(held, F.col("after"))).alias("after"), F.max(held).alias("held")
    )
    first = F.size("own") + n
    listed = F.concat(F.coalesce(F.slice("near", 1, first), F.array().cast("array<string>")), F.slice("popular", 1, first))
    new = F.slice(F.array_except(listed, F.col("own")), 1, n)
    offered = users.filter("held").join(near, "after", "left").crossJoin(popular).select("userId", F.posexplode(new).alias("place", "product"))
    return offered.select("userId", (F.col("place") + 1).alias("rank"), "product")


def held_back_found(finds: DataFrame, **recommended: DataFrame) -> DataFrame:
    """For each named table of recommendations, how many users were offered their held-back product."""
    held = finds.filter("heldBack").select("userId", "product")
    hits = None
    for name, table in recommended.items():
        found = held.join(table.select("userId", "product", F.lit(1).alias("hit")), ["userId", "product"], "left").agg(
            F.lit(name).alias("recommendations"), F.count("*").alias("users"), F.count("hit").alias("found")
        )
        hits = found if hits is None else hits.unionByName(found)
    return hits.withColumn("share", F.try_divide("found", "users"))
