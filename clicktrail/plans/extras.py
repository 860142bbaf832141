"""Batch jobs for product-graph mining and user profiling, taking ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import credit, graph, recommendations, users
from clicktrail.plans.storage import job_folder, write_table
from clicktrail.sources.tables import read_events, table_path


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Product sets seen together in at least 0.1 % of sessions (and 10 baskets)."""
    return graph.frequent_product_sets(read_events(spark, folder), 300, 0.001, 10)


def product_transition_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of products over within-session moves."""
    return graph.product_transition_rank(read_events(spark, folder), 300)


def product_purchase_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases credited to the products that lead to them (sessions at 300 s)."""
    return credit.purchase_credit(read_events(spark, folder), 300)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Write ten new products for each user.

    Beside them lie the learned ``model`` and its ``quality``: the share of
    users who were offered the product held back from the model, next to the
    share that the most popular products reach.
    """
    root = job_folder(spark, "product_recommendations", table_path(folder, "click_events"))
    finds = write_table(recommendations.product_finds(read_events(spark, folder)), f"{root}/finds")
    model = write_table(recommendations.learn_next_products(finds), f"{root}/model")
    offered = write_table(recommendations.recommend_products(finds, model), f"{root}/recommendations")
    popular = recommendations.recommend_products(finds, model.filter("after is null"))
    write_table(recommendations.held_back_found(finds, learned=offered, popular=popular), f"{root}/quality")
    return offered


def user_engagement_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Users grouped into four engagement clusters."""
    return users.engagement_clusters(read_events(spark, folder), k=4)


def automated_user_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Users scored by how machine-like their activity is."""
    return users.automated_user_scores(read_events(spark, folder))
