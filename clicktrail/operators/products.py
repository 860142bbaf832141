"""Product reports: dwell time, rankings, transitions and co-occurrence.

Dwell is the time from a user's first to last event on a product. A product's
score is the longest single-user dwell (the maximum, not the sum), and ranks
are dense: ties share a rank and leave no gap. Rankings run a window per
category over the product-level aggregate, which holds one row per product,
never one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import elapsed_seconds, epoch_seconds, segment_of, utc_day
from clicktrail.functions.schema import validate_events
from clicktrail.operators.sessions import DEFAULT_GAP_SECONDS, assign_session_ordinals, label_rows, number_sessions, time_slice


def user_product_dwell(events: DataFrame) -> DataFrame:
    """Seconds from each user's first to last event on each product, over all data."""
    validate_events(events)
    return events.groupBy("category", "product", "userId").agg(
        elapsed_seconds(F.min("eventTime"), F.max("eventTime")).alias("productSpentTimeSeconds")
    )


def product_dwell(events: DataFrame) -> DataFrame:
    """Longest single-user dwell per (category, product)."""
    return (
        user_product_dwell(events)
        .groupBy("category", "product")
        .agg(F.max("productSpentTimeSeconds").alias("productSpentTimeSeconds"))
    )


def dense_rank_within(df: DataFrame, partition, score: str, name: str = "rank") -> DataFrame:
    """Dense rank by ``score`` descending within ``partition``; NULL scores rank last."""
    w = Window.partitionBy(*partition).orderBy(F.col(score).desc_nulls_last())
    return df.withColumn(name, F.dense_rank().over(w))


def rank_products(events: DataFrame, top_n: int | None = None) -> DataFrame:
    """Dense rank of each category's products by longest single-user dwell.

    Every product is returned, without its score. ``top_n`` keeps ranks up
    to ``top_n``, ties included; Spark then limits each window partition
    before the final sort.
    """
    ranked = dense_rank_within(product_dwell(events), ["category"], "productSpentTimeSeconds")
    if top_n is not None:
        ranked = ranked.filter(F.col("rank") <= top_n)
    return ranked.select("category", "product", "rank")


def rank_products_by_total_dwell(events: DataFrame) -> DataFrame:
    """Rank products by the summed dwell of all their users (0 when none has a time)."""
    totals = (
        user_product_dwell(events)
        .groupBy("category", "product")
        .agg(F.coalesce(F.sum("productSpentTimeSeconds"), F.lit(0)).cast("long").alias("totalSeconds"))
    )
    return dense_rank_within(totals, ["category"], "totalSeconds").select(
        "category", "product", "totalSeconds", "rank"
    )


def rank_products_by_session_dwell(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Rank products by the longest time one user spent on them within one session."""
    validate_events(events)
    labelled = assign_session_ordinals(events, gap_seconds)
    per_session = labelled.groupBy("category", "userId", "ordinal", "product").agg(
        elapsed_seconds(F.min("eventTime"), F.max("eventTime")).alias("__dwell")
    )
    scores = per_session.groupBy("category", "product").agg(F.max("__dwell").alias("score"))
    return dense_rank_within(scores, ["category"], "score").select("category", "product", "score", "rank")


def product_dwell_by_segment(events: DataFrame, gap_seconds: int = 43200) -> DataFrame:
    """Longest single-user dwell per product within one session, split by how long that session was.

    Shows whether a product holds people in quick visits or only in long ones.
    Sessions without any time count as long, and their dwell is NULL.
    """
    validate_events(events)
    rows = events.select("userId", "category", "product", "eventTime")
    labelled = label_rows(events, rows, gap_seconds, bounds=True)
    per_session = labelled.groupBy("category", "userId", "ordinal", "product").agg(
        elapsed_seconds(F.min("eventTime"), F.max("eventTime")).alias("__dwell"),
        elapsed_seconds(F.min("sessionStartTime"), F.max("sessionEndTime")).alias("__length"),
    )
    return per_session.groupBy("category", "product", segment_of("__length").alias("segment")).agg(
        F.max("__dwell").alias("productSpentTimeSeconds")
    )


def purchase_last_view(events: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Every purchase with the buyer's last earlier view of the product, and the seconds between.

    Rows of one buyer and product are ordered per time slice, and each slice
    takes over the last view of the slices before it, so no window holds a
    busy account's whole history. Purchases without a category, product, user
    or time are left out; a view at the very time of the purchase does not count.
    """
    validate_events(events)
    item = ["category", "product", "userId"]
    known = events.dropna(subset=[*item, "eventTime"])
    views = known.filter(F.col("eventType") == "view").select(*item, "eventTime").distinct()
    bought = known.filter(F.col("eventType") == "purchase").select(*item, "eventTime")
    rows = (
        views.withColumn("__view", F.col("eventTime"))
        .unionByName(bought.withColumn("__view", F.lit(None).cast("timestamp")))
        .withColumn("__us", F.unix_micros("eventTime"))
        .withColumn("__slice", F.floor(epoch_seconds("eventTime") / F.lit(slice_seconds)))
    )
    earlier = Window.partitionBy(*item, "__slice").orderBy("__us").rangeBetween(Window.unboundedPreceding, -1)
    here = rows.withColumn("__last", F.max("__view").over(earlier)).filter(F.col("__view").isNull())
    before = Window.partitionBy(*item).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(*item, "__slice")
        .agg(F.max("__view").alias("__latest"))
        .select(*item, "__slice", F.max("__latest").over(before).alias("__carried"))
    )
    last = F.coalesce("__last", "__carried")
    return here.join(carried, [*item, "__slice"]).select(
        *item, "eventTime", last.alias("lastViewTime"), elapsed_seconds(last, "eventTime").alias("secondsToPurchase")
    )


def rank_products_per_day(events: DataFrame) -> DataFrame:
    """Per UTC day, rank each category's products by longest single-user dwell that day."""
    validate_events(events)
    timed = events.filter(F.col("eventTime").isNotNull()).withColumn("day", utc_day("eventTime"))
    scores = (
        timed.groupBy("day", "category", "product", "userId")
        .agg(elapsed_seconds(F.min("eventTime"), F.max("eventTime")).alias("__dwell"))
        .groupBy("day", "category", "product")
        .agg(F.max("__dwell").alias("score"))
    )
    return dense_rank_within(scores, ["day", "category"], "score").select(
        "day", "category", "product", "score", "rank"
    )


def product_unique_users(events: DataFrame) -> DataFrame:
    """Distinct users, events, first and last seen per (category, product)."""
    validate_events(events)
    return events.groupBy("category", "product").agg(
        F.countDistinct("userId").alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.min("eventTime").alias("firstSeen"),
        F.max("eventTime").alias("lastSeen"),
    )


def top_products_by_events(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Each category's most viewed products: those holding at least ``min_share`` of its rows.

    Counts are exact: a grouped count with map-side combine costs one pass
    and a shuffle of one row per (category, product) per task, so there is
    nothing to gain from a sketch here. ``estimate`` is that count.
    """
    validate_events(events)
    counts = events.groupBy("category", "product").agg(F.count(F.lit(1)).alias("estimate"))
    w = Window.partitionBy("category")
    return (
        counts.withColumn("__total", F.sum("estimate").over(w))
        .filter(F.col("estimate") >= F.lit(min_share) * F.col("__total"))
        .select("category", "product", "estimate")
    )


def _distinct_session_rows(events: DataFrame, gap_seconds: int, columns) -> DataFrame:
    """Distinct (session, columns) rows of pairs with non-NULL keys and a product.

    Sessions come from all rows of those pairs; repeats are dropped inside the
    label join's partitions.
    """
    keyed = events.dropna(subset=["userId", "category"])
    wanted = keyed.filter(F.col("product").isNotNull()).select("userId", "category", *columns)
    return label_rows(keyed, wanted, gap_seconds, distinct_on=list(columns))


def session_steps(
    events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, slice_seconds: int = DEFAULT_GAP_SECONDS, distinct: bool = False
) -> DataFrame:
    """Each product of a session with the next one in it, ordered by (eventTime, product).

    ``events`` have a user, category and time. The last product of a session
    has a NULL ``toProduct``; there, ``bought`` tells whether any row of the
    session is a purchase. Rows without a product count for that only.
    ``distinct`` takes repeated events once; they meet in their slice, so that
    takes no shuffle of its own.

    The order is cut into time slices no longer than the timeout, each of which
    lies in one session. Steps inside a slice come from a window per (pair,
    slice), and those from one slice's last product to the next slice's first
    from windows over one row per slice, which also find where sessions end.
    Both read the same shuffled events, and no window holds all rows of a session.
    """
    pair = ["userId", "category"]
    bought = (F.col("eventType") == "purchase").alias("bought")
    rows = events.select(
        *pair, time_slice(gap_seconds, "s", slice_seconds).alias("__slice"), "eventTime", "product", "eventType" if distinct else bought
    ).repartition(*pair, "__slice")
    if distinct:
        rows = rows.distinct().select(*pair, "__slice", "eventTime", "product", bought)
    earlier = Window.partitionBy(*pair, "__slice").orderBy("eventTime", "product").rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.select(
        "category", F.last("product", ignorenulls=True).over(earlier).alias("fromProduct"), F.col("product").alias("toProduct"), "bought"
    ).filter(F.col("fromProduct").isNotNull() & F.col("toProduct").isNotNull())
    place = F.when(F.col("product").isNotNull(), F.struct("eventTime", "product"))
    slices = rows.groupBy(*pair, "__slice").agg(
        F.min("eventTime").alias("__first"), F.max("eventTime").alias("__last"),
        F.min(place)["product"].alias("__from"), F.max(place)["product"].alias("__to"),
        F.coalesce(F.max("bought"), F.lit(False)).alias("__bought"),
    )
    session = Window.partitionBy(*pair, "__ord")
    across = (
        number_sessions(slices, gap_seconds, "s", pair)
        .withColumn("bought", F.max("__bought").over(session))
        .filter(F.col("__from").isNotNull())
        .select("category", F.col("__to").alias("fromProduct"),
                F.lead("__from").over(session.orderBy("__slice")).alias("toProduct"), "bought")
    )
    return inner.unionByName(across)


def product_transitions(
    events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, slice_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Count moves from one product to a different next product within sessions."""
    validate_events(events)
    known = events.dropna(subset=["userId", "category", "eventTime"])
    moves = session_steps(known, gap_seconds, slice_seconds).filter(F.col("fromProduct") != F.col("toProduct"))
    return moves.groupBy("category", "fromProduct", "toProduct").agg(F.count(F.lit(1)).alias("transitions"))


def session_baskets(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per (session, distinct non-NULL product), sessions of non-NULL keys only."""
    return (
        _distinct_session_rows(events, gap_seconds, ["eventTime", "product"])
        .select("userId", "category", "ordinal", "product")
        .distinct()
    )


def co_session_product_pairs(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    min_sessions: int = 5,
    block_size: int = 64,
) -> DataFrame:
    """Count the sessions holding both products of each pair (at least ``min_sessions``).

    A pair can only reach the threshold if each of its products does, so
    products seen in fewer sessions are pruned first. A basket larger than
    ``block_size`` is hashed into about size / block_size blocks and pairs
    are built block against block, each block pair joined on its own key:
    a huge basket spreads its pairs over many tasks instead of one, and the
    pair counts are summed with map-side combine. Ordinary baskets are a
    single block.
    """
    validate_events(events)
    baskets = session_baskets(events, gap_seconds)
    session = ["userId", "category", "ordinal"]
    frequent = (
        baskets.groupBy("product").agg(F.count(F.lit(1)).alias("__n")).filter(F.col("__n") >= min_sessions)
    )
    # The pruned baskets feed five branches below; materialize them once in the
    # checkpoint folder instead of re-running the sessionization for each.
    kept = baskets.join(frequent.select("product"), "product", "left_semi").checkpoint()
    sizes = kept.groupBy(*session).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("long").alias("__blocks")
    )
    items = kept.join(sizes, session).withColumn("__block", F.pmod(F.xxhash64("product"), F.col("__blocks")))
    block_pairs = (
        sizes.withColumn("__ba", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__blocks") - 1)))
        .withColumn("__bb", F.explode(F.sequence(F.col("__ba"), F.col("__blocks") - 1)))
        .drop("__blocks")
    )
    a = items.select(*session, F.col("__block").alias("__ba"), F.col("product").alias("__pa"))
    b = items.select(*session, F.col("__block").alias("__bb"), F.col("product").alias("__pb"))
    pairs = (
        block_pairs.join(a, [*session, "__ba"])
        .join(b, [*session, "__bb"])
        .filter((F.col("__ba") < F.col("__bb")) | (F.col("__pa") < F.col("__pb")))
        .filter(F.col("__pa") != F.col("__pb"))
        .select(F.least("__pa", "__pb").alias("productA"), F.greatest("__pa", "__pb").alias("productB"))
    )
    return (
        pairs.groupBy("productA", "productB")
        .agg(F.count(F.lit(1)).alias("sessions"))
        .filter(F.col("sessions") >= min_sessions)
    )
