"""User-level profiles: engagement clusters and automated-agent scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.columns import epoch_seconds
from clicktrail.functions.schema import validate_events
from clicktrail.operators.sessions import DEFAULT_GAP_SECONDS, summarize_sessions

#: How many times the median user's value makes a signal count one half.
UNUSUAL = 5


def user_profiles(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per non-NULL user: sessions, mean and longest session seconds, events,
    distinct products, distinct categories and distinct active minutes."""
    validate_events(events)
    users = events.filter(F.col("userId").isNotNull())
    # Sessions hold every event of their user and category, so they tell both without another look at the events.
    sess = (
        summarize_sessions(users, gap_seconds)
        .groupBy("userId")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.avg("sessionDuration"), F.lit(0.0)).alias("meanSessionSeconds"),
            F.coalesce(F.max("sessionDuration"), F.lit(0)).alias("longestSessionSeconds"),
            F.sum("eventCount").alias("events"),
            F.countDistinct("category").alias("categories"),
        )
    )
    minute = F.floor(epoch_seconds("eventTime") / 60)
    activity = users.select("userId", "product", minute.alias("minute")).groupBy("userId").agg(
        F.countDistinct("product").alias("products"), F.countDistinct("minute").alias("activeMinutes")
    )
    return sess.join(activity, "userId").select(
        "userId", "sessions", "meanSessionSeconds", "longestSessionSeconds", "events", "products", "categories", "activeMinutes"
    )


def engagement_clusters(
    events: DataFrame, k: int = 4, gap_seconds: int = DEFAULT_GAP_SECONDS, seed: int = 7
) -> DataFrame:
    """Group users into ``k`` engagement clusters with Spark ML k-means.

    Features, log-scaled then standardized: session count, mean session
    length and the number of distinct products viewed. Clusters are
    renumbered by mean session length, so cluster 0 is the least engaged.
    Columns: userId, sessions, meanSessionSeconds, products, cluster.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    prof = user_profiles(events, gap_seconds).select(
        "userId",
        "sessions",
        "meanSessionSeconds",
        "products",
        F.log1p("sessions").alias("f_sessions"),
        F.log1p("meanSessionSeconds").alias("f_length"),
        F.log1p("products").alias("f_products"),
    ).checkpoint()  # each fitting step and the centres read the profiles again
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["f_sessions", "f_length", "f_products"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="__c"),
        ]
    )
    scored = pipeline.fit(prof).transform(prof)
    centers = scored.groupBy("__c").agg(F.avg("f_length").alias("__len"))
    order = centers.withColumn("cluster", F.row_number().over(Window.orderBy("__len", "__c")) - 1)
    return scored.join(F.broadcast(order.select("__c", "cluster")), "__c").select(
        "userId", "sessions", "meanSessionSeconds", "products", F.col("cluster").cast("int").alias("cluster")
    )


def automated_user_scores(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Score each user from 0 to 1 by how machine-like their activity is.

    Three signals are compared with the median user: events per active
    minute, the longest session (people pause, crawlers do not) and the number
    of distinct products viewed (a crawler sweeps the catalog). A signal of
    ``UNUSUAL`` times the median counts one half, and more comes ever closer to
    one, so scores do not depend on the period that the table covers.
    ``automated`` flags a mean of at least 0.5.
    """
    rate = F.col("events") / F.greatest(F.col("activeMinutes"), F.lit(1))
    prof = user_profiles(events, gap_seconds).withColumn("rate", rate).checkpoint()  # read for the medians, then scored
    signals = ("rate", "longestSessionSeconds", "products")
    medians = prof.agg(*[F.percentile_approx(s, 0.5).alias(s) for s in signals]).first()
    score = sum(F.col(s) / (F.col(s) + UNUSUAL * max(medians[s] or 0, 1)) for s in signals) / len(signals)
    return prof.select(
        "userId",
        "events",
        F.col("rate").alias("eventsPerActiveMinute"),
        "longestSessionSeconds",
        "products",
        score.alias("score"),
        (score >= 0.5).alias("automated"),
    )
