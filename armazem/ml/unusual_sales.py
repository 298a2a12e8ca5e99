"""Sales anomaly detection using the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012).

Each sale has five coarse categorical features, and the model is one histogram per feature. A feature's score
(``surprise``) is the log ratio of its modal count to the count of the sale's value, and the sale's score is their sum.
The method is unsupervised and identifies the feature that contributes most.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armazem.functions.text import is_valid_cep
from armazem.operators.joins import lookup_join, star_join
from armazem.plans.customers import get_latest_customers
from armazem.plans.locations import get_latest_snapshots
from armazem.schemas import SALE_SCHEMA, UPLOAD_FIELDS
from armazem.sources.tables import read_tables
from armazem.storage import datasets, folders

FEATURES = ("amount", "product", "customer", "place", "delay")

# A product name with fewer sales than this is more likely a misspelling than a real product.
_MIN_PRODUCT_SALES = 10


def _round_to_power_of_two(value: Column) -> Column:
    return F.pow(2, F.rint(F.log2(value)))


def _compute_product_baselines(sales: DataFrame) -> DataFrame:
    """Compute each product's sales count and geometric mean amount, which is robust to a few extreme values."""
    geometric_mean = F.exp(F.avg(F.ln(F.when(F.col("valor") > 0, F.col("valor")))))
    return sales.groupBy("produto").agg(
        F.count("*").alias("product_sales"), geometric_mean.alias("usual")
    )


def build_sale_features(
    sales: DataFrame, customers: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return each sale with its categorical features as human-readable labels."""
    products = datasets.materialize_with_stats(
        _compute_product_baselines(sales), "products"
    )
    buyers = get_latest_customers(customers, "estado", "data_cadastro").withColumn(
        "is_customer", F.lit(True)
    )
    locations = get_latest_snapshots(snapshots).select(
        "cep", "state", F.lit(True).alias("is_fetched")
    )
    joined = star_join(sales, {"cep": locations, "cliente_id": buyers})
    # Join the product baselines last to avoid shuffling their columns with every sale.
    enriched = lookup_join(joined, products, ["produto"], sample_from=sales)

    upload_day = F.col("uploaded_at").cast("date")
    delay = F.datediff(upload_day, "data_venda")
    ratio = _round_to_power_of_two(F.col("valor") / F.coalesce("usual", "valor"))
    features = {
        "amount": F.when(F.col("valor").isNull(), "missing")
        .when(F.col("valor") <= 0, "not positive")
        .otherwise(
            F.concat(F.lit("about "), ratio.cast("string"), F.lit(" times the usual"))
        ),
        "product": F.when(F.col("produto").isNull(), "missing")
        .when(F.col("product_sales") < _MIN_PRODUCT_SALES, "hardly ever sold")
        .otherwise("established"),
        "customer": F.when(F.col("cliente_id").isNull(), "missing")
        .when(F.col("is_customer").isNull(), "unknown")
        .when(upload_day < F.col("data_cadastro"), "not yet signed up")
        .otherwise("known"),
        "place": F.when(F.col("cep").isNull(), "missing")
        .when(~is_valid_cep(F.col("cep")), "malformed")
        .when(F.col("is_fetched").isNull(), "never fetched")
        .when(
            F.col("state") != F.upper(F.trim("estado")), "outside the customer's state"
        )
        .otherwise("plausible"),
        "delay": F.when(delay.isNull(), "undated")
        .when(delay < 0, "dated after its upload")
        .when(delay <= 1, "prompt")
        .otherwise(F.format_string("about %.0f days", _round_to_power_of_two(delay))),
    }
    return enriched.select(
        *SALE_SCHEMA, *UPLOAD_FIELDS, *[features[name].alias(name) for name in FEATURES]
    )


def fit_histograms(sale_features: DataFrame) -> DataFrame:
    """Compute the ``surprise`` score per feature (``trait``) and ``value``; a feature has at most about 100 values."""
    counts = (
        sale_features.unpivot([], list(FEATURES), "trait", "value")
        .groupBy("trait", "value")
        .count()
    )
    return counts.withColumn(
        "surprise",
        F.ln(F.max("count").over(Window.partitionBy("trait")) / F.col("count")),
    )


def score_sales(sale_features: DataFrame, histograms: DataFrame) -> DataFrame:
    """Return each sale with its per-feature scores, their sum as ``score``, and the top feature as ``main_reason``.

    A value missing from the histograms gets a pseudocount of 0.5.
    """
    bins = histograms.collect()
    feature_scores = {}
    for name in FEATURES:
        feature_bins = [row for row in bins if row.trait == name]
        score_by_value = F.map_from_arrays(
            F.lit([row.value for row in feature_bins]).cast("array<string>"),
            F.lit([row.surprise for row in feature_bins]).cast("array<double>"),
        )
        unseen_score = F.ln(
            F.lit(2 * max((row["count"] for row in feature_bins), default=1))
        )
        feature_scores[f"{name}_surprise"] = F.coalesce(
            F.try_element_at(score_by_value, name), unseen_score
        )
    score = sum(map(F.col, feature_scores))
    max_score = F.greatest(*feature_scores)
    reasons = [
        F.when(
            F.col(f"{name}_surprise") == max_score, F.concat(F.lit(f"{name}: "), name)
        )
        for name in FEATURES
    ]
    return (
        sale_features.withColumns(feature_scores)
        .withColumns(
            {"score": score, "main_reason": F.when(score > 0, F.coalesce(*reasons))}
        )
        .withColumnRenamed("id", "venda_id")
        .drop(*FEATURES)
    )


def score_unusual_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the feature histograms, then score every sale. Higher scores are more anomalous."""
    tables = read_tables(spark, data_dir, "vendas", "clientes", "cep_snapshots")
    sale_features = datasets.materialize(build_sale_features(*tables), "sale-traits")
    path = f"{out_dir or folders.work_folder(spark, 'unusual-sales')}/trait_histograms"
    return score_sales(
        sale_features, datasets.store(fit_histograms(sale_features), path)
    )
