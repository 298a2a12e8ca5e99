"""Recommend products that customers have not yet purchased.

Customers are assigned to preference clusters (the ``taste`` column), each a distribution over products (a
mixture of multinomials, fitted by hard expectation-maximization). Each customer gets their cluster's top
products, excluding past purchases. Every step is linear in the number of purchases: no product pairs are
generated and no customer is scored against the full catalog, yet every product is a candidate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.ml import HOLDOUT_START
from armazem.operators.joins import lookup_join
from armazem.operators.ranking import get_top_n_per_key
from armazem.operators.timeline import SkewAwareWindow, row_count
from armazem.session import run_concurrently
from armazem.sources.tables import read_table
from armazem.storage import datasets, folders

PAIR_KEY = ["cliente_id", "produto"]

# Smooth each cluster with this many pseudo-counts, distributed by overall popularity, to avoid zero probabilities.
_PRIOR_PURCHASES = 100


def build_purchase_pairs(sales: DataFrame, cutoff: str) -> DataFrame:
    """Return distinct customer-product pairs, flagged for purchases ``before`` and ``since`` the cutoff."""
    is_before_cutoff = F.col("data_venda") < F.lit(cutoff).cast("date")
    valid_sales = sales.select(*PAIR_KEY, "data_venda").dropna()
    pairs = valid_sales.groupBy(*PAIR_KEY).agg(
        F.bool_or(is_before_cutoff).alias("before"),
        F.bool_or(~is_before_cutoff).alias("since"),
    )
    # Co-locate each customer's pairs so later aggregations shuffle one row per customer instead of one per pair.
    return pairs.hint("rebalance", "cliente_id")


def _sum_vectors_by_key(
    df: DataFrame, key_col: str, vector_col: str, vector_size: int
) -> DataFrame:
    """Compute the row count (``purchases``) and the elementwise sum of an array column for each key."""
    sum_exprs = ", ".join(f"sum({vector_col}[{index}])" for index in range(vector_size))
    return df.groupBy(key_col).agg(
        F.count("*").alias("purchases"), F.expr(f"array({sum_exprs})").alias(vector_col)
    )


def _estimate_product_weights(
    purchases: DataFrame, memberships: DataFrame, num_clusters: int
) -> DataFrame:
    """Estimate each product's log-probability per cluster from the customers' membership weights (``share``)."""
    weighted_purchases = lookup_join(
        purchases, memberships.select("cliente_id", "share"), ["cliente_id"], "inner"
    )
    counts = datasets.materialize(
        _sum_vectors_by_key(weighted_purchases, "produto", "share", num_clusters),
        "taste-counts",
    )
    total_purchases, *cluster_sizes = counts.selectExpr(
        "sum(purchases)", *[f"sum(share[{i}])" for i in range(num_clusters)]
    ).first()
    weight_exprs = [
        f"ln((share[{index}] + {_PRIOR_PURCHASES} * purchases / {total_purchases}) / {size + _PRIOR_PURCHASES}D)"
        for index, size in enumerate(cluster_sizes)
    ]
    return counts.selectExpr("produto", f"array({', '.join(weight_exprs)}) AS weight")


def _assign_clusters(
    purchases: DataFrame, weights: DataFrame, num_clusters: int
) -> DataFrame:
    log_likelihoods = _sum_vectors_by_key(
        lookup_join(purchases, weights, ["produto"], "inner"),
        "cliente_id",
        "weight",
        num_clusters,
    )
    cluster_expr = "CAST(array_position(weight, array_max(weight)) - 1 AS INT) AS taste"
    return datasets.materialize(
        log_likelihoods.selectExpr("cliente_id", "purchases", cluster_expr), "tastes"
    )


def fit_preference_clusters(
    purchases: DataFrame, num_clusters: int = 24, num_iterations: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Return each customer's cluster assignment and each cluster's ``weight`` for each product.

    Each cluster is initialized from the buyers of one of the most popular products.
    """
    top_products = (
        purchases.groupBy("produto")
        .count()
        .orderBy(F.desc("count"), "produto")
        .limit(num_clusters)
    )
    seed_products = [row.produto for row in top_products.collect()]
    if not seed_products:
        return fit_popularity_baseline(purchases)
    num_clusters = len(seed_products)
    seed_indicators = F.transform(
        F.lit(seed_products), lambda seed: (seed == F.col("produto")).cast("int")
    )
    # Normalize by purchase count so that an account that buys everything does not dilute every cluster.
    memberships = _sum_vectors_by_key(
        purchases.withColumn("share", seed_indicators),
        "cliente_id",
        "share",
        num_clusters,
    ).selectExpr(
        "cliente_id", "transform(share, bought -> bought / purchases) AS share"
    )
    for _ in range(num_iterations):
        weights = _estimate_product_weights(purchases, memberships, num_clusters)
        assignments = _assign_clusters(purchases, weights, num_clusters)
        memberships = assignments.withColumn(
            "share",
            F.expr(f"transform(sequence(0, {num_clusters - 1}), t -> int(t = taste))"),
        )
    return assignments, weights.select(
        "produto", F.posexplode("weight").alias("taste", "weight")
    )


def fit_popularity_baseline(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return assignments and weights for a single-cluster baseline that weights products by buyer count."""
    single_cluster = purchases.withColumn("taste", F.lit(0))
    return (
        single_cluster.groupBy("cliente_id", "taste").agg(
            F.count("*").alias("purchases")
        ),
        datasets.materialize(
            single_cluster.groupBy("produto", "taste").agg(
                F.count("*").alias("weight")
            ),
            "popularity",
        ),
    )


def recommend(
    purchases: DataFrame, assignments: DataFrame, weights: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` products by weight in each customer's cluster, excluding past purchases.

    For a customer who bought n products, the result is always within the top n + ``count`` ranks, so
    limiting the candidates to those is exact.
    """
    sortable_weights = weights.withColumn("lightness", -F.col("weight"))
    ranked = SkewAwareWindow(sortable_weights, "taste", ["lightness", "produto"]).scan(
        sortable_weights, place=row_count()
    )
    product_ranks = datasets.materialize(
        ranked.select("taste", "place", "produto"), "places"
    )
    candidate_rank = F.explode(
        F.sequence(F.lit(0), F.col("purchases") + count - 1)
    ).alias("place")
    candidates = lookup_join(
        assignments.select("cliente_id", "taste", candidate_rank),
        product_ranks,
        ["taste", "place"],
        "inner",
    )
    recommendations = get_top_n_per_key(
        candidates.join(purchases, PAIR_KEY, "left_anti"),
        ["cliente_id"],
        [F.asc("place")],
        count,
    )
    return recommendations.select("cliente_id", "rank_no", "produto")


def count_hits(recommendations: DataFrame, pairs: DataFrame) -> int:
    """Count the recommendations that customers purchased in the holdout period."""
    return recommendations.join(pairs.filter("since"), PAIR_KEY, "left_semi").count()


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = HOLDOUT_START,
    count: int = 5,
) -> DataFrame:
    """Train on sales before ``cutoff``, then write the recommendations and the model and baseline hit counts."""
    output_root = out_dir or folders.work_folder(spark, "recommendations")
    pairs = datasets.materialize(
        build_purchase_pairs(read_table(spark, data_dir, "vendas"), cutoff), "purchases"
    )
    purchases = pairs.filter("before").select(*PAIR_KEY)
    recommendations, baseline_hits = run_concurrently(
        spark,
        lambda: datasets.store(
            recommend(purchases, *fit_preference_clusters(purchases), count),
            f"{output_root}/recommendations",
        ),
        lambda: count_hits(
            recommend(purchases, *fit_popularity_baseline(purchases), count), pairs
        ),
    )
    metrics = [(count_hits(recommendations, pairs), baseline_hits)]
    schema = {"hits": "bigint", "baseline_hits": "bigint"}
    datasets.replace(
        datasets.create_literal_df(spark, metrics, schema),
        f"{output_root}/recommendation_hits",
    )
    return recommendations
