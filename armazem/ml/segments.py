"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armazem.functions.values import money_sum
from armazem.schemas import Fields
from armazem.sources.tables import read_table
from armazem.storage import datasets, folders

RFM_COLUMNS = ("recency_days", "purchases", "spend")
MODEL_SCHEMA: Fields = {
    "means": "array<double>",
    "deviations": "array<double>",
    "centres": "array<array<double>>",
}


def compute_rfm_metrics(sales: DataFrame, as_of: str) -> DataFrame:
    """Compute each customer's recency in days, purchase count and total spend from sales before ``as_of``."""
    as_of_date = F.lit(as_of).cast("date")
    return (
        sales.filter(
            F.col("cliente_id").isNotNull() & (F.col("data_venda") < as_of_date)
        )
        .groupBy("cliente_id")
        .agg(
            F.datediff(as_of_date, F.max("data_venda")).alias("recency_days"),
            F.count("*").alias("purchases"),
            F.zeroifnull(money_sum("valor")).alias("spend"),
        )
    )


def _log_features() -> list[Column]:
    """Log-transform the long-tailed RFM metrics so that a few outliers do not dominate the clusters."""
    return [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(_log_features(), means, stddevs)
    ]


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters for the log RFM features, and standardized centroids sorted by ascending spend."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, rfm_metrics: DataFrame, segments: int = 5) -> "SegmentModel":
        """Fit the scaling parameters and centroids on the RFM metrics of all customers."""
        means, stddevs, customer_count = rfm_metrics.agg(
            F.array(*map(F.avg, _log_features())),
            F.array(*map(F.stddev_pop, _log_features())),
            F.count("*"),
        ).first()
        if not customer_count:
            return cls(means, stddevs, [[0.0] * len(RFM_COLUMNS)])
        training_data = rfm_metrics.select(
            array_to_vector(F.array(*_standardize_features(means, stddevs))).alias(
                "features"
            )
        )
        centroids = (
            KMeans(k=segments, maxIter=100, tol=0.005, seed=1)
            .fit(training_data)
            .clusterCenters()
        )
        return cls(
            means,
            stddevs,
            sorted((centroid.tolist() for centroid in centroids), key=lambda c: c[-1]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model written by :meth:`save`."""
        return cls(*datasets.read(spark, path, MODEL_SCHEMA).first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single Parquet row."""
        datasets.replace(
            datasets.create_literal_df(
                spark, [(self.means, self.deviations, self.centres)], MODEL_SCHEMA
            ),
            path,
        )

    def assign(self, rfm_metrics: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest centroid."""
        features = _standardize_features(self.means, self.deviations)
        squared_distances = F.array(
            *[
                sum((x - c) ** 2 for x, c in zip(features, centroid))
                for centroid in self.centres
            ]
        )
        nearest_index = (
            F.array_position(squared_distances, F.array_min(squared_distances)) - 1
        )
        return rfm_metrics.withColumn("segment", nearest_index.cast("int"))


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: str = "2026-01-01",
    segments: int = 5,
) -> DataFrame:
    """Fit and save the model, then assign each customer to a segment. Segment 0 has the lowest spend."""
    rfm_metrics = datasets.materialize(
        compute_rfm_metrics(read_table(spark, data_dir, "vendas"), as_of), "measures"
    )
    model = SegmentModel.fit(rfm_metrics, segments)
    model.save(
        spark, f"{out_dir or folders.work_folder(spark, 'segments')}/segment_model"
    )
    return model.assign(rfm_metrics)
