"""Predict each customer's repurchase probability with logistic regression on purchase recency and frequency."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armazem.ml import HOLDOUT_START
from armazem.sources.tables import read_table
from armazem.storage import datasets, folders

HORIZON_DAYS = 90

_LOOKBACK_DAYS = (30, 90, 180, 270)
_NUM_FEATURES = len(_LOOKBACK_DAYS) + 5


def get_purchase_days(sales: DataFrame) -> DataFrame:
    """Return the distinct purchase dates for each customer."""
    return sales.select("cliente_id", "data_venda").dropna().distinct()


def build_labeled_examples(
    purchase_days: DataFrame, cutoff: date, in_season: bool = True
) -> DataFrame:
    """Build pre-cutoff ``features`` and a ``bought`` label for each customer who purchased before the cutoff."""
    days_ago = F.datediff(F.lit(cutoff), "data_venda")
    past_purchase_age = F.when(days_ago > 0, days_ago)
    lookback_counts = [
        F.count_if(days_ago.between(1, lookback)) for lookback in _LOOKBACK_DAYS
    ]
    recency = F.min(past_purchase_age)
    tenure = F.least(F.max(past_purchase_age), F.lit(_LOOKBACK_DAYS[-1]))
    # Scale recency by purchase rate, since long inactivity is a stronger signal for frequent buyers.
    missed_purchases = recency * F.count(past_purchase_age) / F.max(past_purchase_age)
    features = [
        F.log1p(value)
        for value in [
            *lookback_counts,
            F.count(past_purchase_age),
            recency,
            tenure,
            missed_purchases,
        ]
    ]
    return (
        purchase_days.groupBy("cliente_id")
        .agg(
            F.date_sub(F.lit(cutoff), recency).alias("last_purchase"),
            F.array(*features, F.lit(float(in_season))).alias("features"),
            F.bool_or(days_ago.between(1 - HORIZON_DAYS, 0)).alias("bought"),
        )
        .filter("last_purchase IS NOT NULL")
    )


def train(purchase_days: DataFrame, cutoff: date) -> LogisticRegressionModel:
    """Train on the two periods most similar to the prediction window: the latest, and the same period a year earlier."""
    history = purchase_days.filter(F.col("data_venda") < cutoff)
    recent_examples = build_labeled_examples(
        history, cutoff - timedelta(HORIZON_DAYS), in_season=False
    )
    last_year_examples = build_labeled_examples(history, cutoff - timedelta(365))
    # A Laplace prior of one example per class keeps the fit defined when the history is too short to contain both.
    prior = datasets.create_literal_df(
        purchase_days.sparkSession,
        [([0.0] * _NUM_FEATURES, label) for label in (False, True)],
        {"features": "array<double>", "bought": "boolean"},
    )
    examples = datasets.materialize(
        recent_examples.unionByName(last_year_examples)
        .select(*prior.columns)
        .unionByName(prior),
        "cases",
    )
    training_data = examples.select(
        array_to_vector("features").alias("features"),
        F.col("bought").cast("int").alias("label"),
    )
    return LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_data)


def score(
    model: LogisticRegressionModel, purchase_days: DataFrame, cutoff: date
) -> DataFrame:
    """Return each known customer's repurchase ``probability`` as of the cutoff, with the actual outcome."""
    predictions = model.transform(
        build_labeled_examples(purchase_days, cutoff).withColumn(
            "features", array_to_vector("features")
        )
    )
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return predictions.select("cliente_id", "last_purchase", probability, "bought")


def evaluate(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and a recency-only baseline, along with the model's calibration.

    Customers are bucketed by day or by probability increments of 0.00001 to bound the size of the ranking window.
    """
    bucket_cols = [
        F.floor(F.col("probability") * 100_000).alias("model"),
        F.unix_date("last_purchase").cast("bigint").alias("last_purchase"),
    ]
    bucket_counts = (
        scores.unpivot(["probability", "bought"], bucket_cols, "ranking", "step")
        .groupBy("ranking", "step")
        .agg(
            F.count_if("bought").alias("buyers"),
            F.count_if(~F.col("bought")).alias("others"),
            F.sum("probability").alias("expected"),
        )
    )
    negatives_below = (
        F.sum("others").over(Window.partitionBy("ranking").orderBy("step"))
        - F.col("others") / 2
    )
    customer_count = F.sum("buyers") + F.sum("others")
    return (
        bucket_counts.withColumn("wins", F.col("buyers") * negatives_below)
        .groupBy("ranking")
        .agg(
            F.try_divide(
                F.try_divide(F.sum("wins"), F.sum("buyers")), F.sum("others")
            ).alias("auc"),
            customer_count.alias("customers"),
            (F.sum("buyers") / customer_count).alias("share_bought"),
            F.when(
                F.col("ranking") == "model", F.sum("expected") / customer_count
            ).alias("mean_probability"),
        )
    )


def predict_repurchase(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = HOLDOUT_START,
) -> DataFrame:
    """Train on sales before ``cutoff``, save and reload the model, then write its scores and evaluation metrics."""
    output_root = out_dir or folders.work_folder(spark, "repurchase")
    cutoff_date = date.fromisoformat(cutoff)
    purchase_days = datasets.materialize(
        get_purchase_days(read_table(spark, data_dir, "vendas")), "shopping-days"
    )
    with folders.replacing(spark, f"{output_root}/repurchase_model") as target_path:
        train(purchase_days, cutoff_date).save(target_path)
    model = LogisticRegressionModel.load(f"{output_root}/repurchase_model")
    scores = datasets.store(
        score(model, purchase_days, cutoff_date), f"{output_root}/repurchase_scores"
    )
    datasets.replace(evaluate(scores), f"{output_root}/repurchase_evaluation")
    return scores
