"""Daily demand forecasting per product.

Daily counts for a single product are mostly noise, so the model fits only a smoothed weekly level per
product. Day-of-week seasonality and the decay factor are pooled across all products.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armazem.functions.values import sum_counts
from armazem.ml import HOLDOUT_START
from armazem.sources.tables import read_table
from armazem.storage import datasets, folders

HORIZON_WEEKS = 4

# Candidate decay factors: the weight of a week relative to the following week.
_DECAYS = (0.6, 0.75, 0.85, 0.92, 0.96, 0.99)
# Minimum number of weeks to average over, so a new product's first days of sales are not extrapolated.
_DECAY_CANDIDATES = 4
# A day exceeding every nearby day's sales by this factor is an outlier, such as a duplicate upload.
_OUTLIER_FACTOR = 10


def count_daily_sales(sales: DataFrame, cutoff: str) -> DataFrame:
    """Count sales as ``sold`` per product and ``day``, where day 0 is the cutoff and earlier days are negative."""
    day = F.datediff("data_venda", F.lit(cutoff).cast("date")).alias("day")
    valid_sales = sales.filter("produto IS NOT NULL AND data_venda IS NOT NULL")
    return valid_sales.groupBy("produto", day).agg(F.count("*").alias("sold"))


def cap_outliers(history: DataFrame) -> DataFrame:
    """Cap isolated single-day spikes at the product's highest count on nearby days.

    Spikes lasting two days count as real demand, as do days with no nearby sales to compare against. The window
    runs over daily counts, so partition size is bounded by the number of days even for the best-selling product.
    """
    product_window = Window.partitionBy("produto").orderBy("day")
    radius_days = 7 * HORIZON_WEEKS
    nearby_max = F.greatest(
        *[
            F.max("sold").over(product_window.rangeBetween(*bounds))
            for bounds in ((-radius_days, -1), (1, radius_days))
        ]
    )
    is_outlier = F.col("sold") > _OUTLIER_FACTOR * nearby_max
    return history.withColumn(
        "sold", F.when(is_outlier, nearby_max).otherwise(F.col("sold"))
    )


def _weekly_ewma(decay: float, before_day: int = 0) -> Column:
    """Return an aggregate expression for the exponentially weighted mean of weekly sales, including zero-sales weeks."""
    weeks_ago = F.when(
        F.col("day") < before_day, F.floor((before_day - 1 - F.col("day")) / 7)
    )
    num_weeks = F.greatest(F.max(weeks_ago) + 1, F.lit(_DECAY_CANDIDATES))
    return (
        F.sum(F.col("sold") * F.pow(decay, weeks_ago))
        * (1 - decay)
        / (1 - F.pow(decay, num_weeks))
    )


def choose_decay(history: DataFrame) -> float:
    """Select the decay factor with the lowest squared error in a backtest on the last weeks of history."""
    validation_start = -7 * HORIZON_WEEKS
    actual_weekly_mean = (
        sum_counts(F.when(F.col("day") >= validation_start, F.col("sold")))
        / HORIZON_WEEKS
    )
    residuals = history.groupBy("produto").agg(
        F.array(
            *[
                _weekly_ewma(decay, validation_start) - actual_weekly_mean
                for decay in _DECAYS
            ]
        ).alias("misses")
    )
    squared_errors = residuals.agg(
        *[F.zeroifnull(F.sum(F.col("misses")[i] ** 2)) for i in range(len(_DECAYS))]
    ).first()
    return min(zip(squared_errors, _DECAYS))[1]


def compute_weekday_shares(history: DataFrame) -> list[float]:
    """Return each weekday's smoothed share of weekly sales, starting with the cutoff's weekday."""
    sales_by_weekday = dict(history.groupBy(F.pmod("day", 7)).sum("sold").collect())
    return [
        (sales_by_weekday.get(weekday, 0) + 1) / (sum(sales_by_weekday.values()) + 7)
        for weekday in range(7)
    ]


def forecast(daily_counts: DataFrame) -> DataFrame:
    """Return ``forecast``, ``actual`` and ``baseline`` sales for each known product and ``day`` in the horizon.

    The baseline is a seasonal naive forecast that repeats the last week of history.
    """
    history = daily_counts.filter("day < 0")
    capped_history = datasets.materialize(cap_outliers(history), "usual-counts")
    levels = capped_history.groupBy("produto").agg(
        _weekly_ewma(choose_decay(capped_history)).alias("level")
    )
    forecast_grid = levels.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.lit(7 * HORIZON_WEEKS - 1)))
    )
    actuals = daily_counts.filter(
        F.col("day").between(0, 7 * HORIZON_WEEKS - 1)
    ).withColumnRenamed("sold", "actual")
    last_week = history.filter("day >= -7").selectExpr(
        "produto", "day + 7 AS weekday", "sold AS baseline"
    )
    prediction = (
        F.col("level") * F.lit(compute_weekday_shares(capped_history))[F.col("weekday")]
    )
    return (
        forecast_grid.withColumn("weekday", F.col("day") % 7)
        .join(actuals, ["produto", "day"], "left")
        .join(last_week, ["produto", "weekday"], "left")
        .select("produto", "day", prediction.alias("forecast"), "actual", "baseline")
        .fillna(0, ["actual", "baseline"])
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the sum of squared errors, mean absolute error and bias for the model and the baseline."""
    error = F.col("predicted") - F.col("actual")
    return (
        forecasts.unpivot("actual", ["forecast", "baseline"], "method", "predicted")
        .groupBy("method")
        .agg(
            F.sum(error * error).alias("squared_error"),
            F.avg(F.abs(error)).alias("mean_absolute_error"),
            F.avg(error).alias("bias"),
        )
    )


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = HOLDOUT_START,
) -> DataFrame:
    """Forecast the four weeks from ``cutoff`` using earlier sales, and write the forecasts and error metrics."""
    output_root = out_dir or folders.work_folder(spark, "demand")
    daily_counts = datasets.materialize(
        count_daily_sales(read_table(spark, data_dir, "vendas"), cutoff), "daily-counts"
    )
    forecast_day = F.date_add(F.lit(cutoff).cast("date"), F.col("day")).alias(
        "forecast_day"
    )
    dated_forecasts = forecast(daily_counts).select(
        "produto", forecast_day, "forecast", "actual", "baseline"
    )
    forecasts = datasets.store(dated_forecasts, f"{output_root}/demand_forecasts")
    datasets.replace(compute_forecast_errors(forecasts), f"{output_root}/demand_errors")
    return forecasts.drop("baseline")
