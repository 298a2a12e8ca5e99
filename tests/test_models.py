"""Evaluate the models against simple baselines on holdout sales and check for data leakage."""

import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from armazem.ml import HOLDOUT_START, sql
from armazem.ml.demand import forecast_product_demand
from armazem.ml.recommendations import recommend_products
from armazem.ml.repurchase import predict_repurchase
from armazem.ml.segments import RFM_COLUMNS, SegmentModel, segment_customers
from armazem.ml.unusual_sales import FEATURES, build_sale_features, score_unusual_sales
from armazem.sources.tables import read_table, read_tables, table_path
from tests.support import assert_matches_sql, collect_row_counts, run_sql, write_tables

parametrize_datasets = pytest.mark.parametrize("data", ["sample", "awkward", "no_rows"])


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@parametrize_datasets
def test_repurchase_model_beats_recency_baseline_and_is_calibrated(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    result_df = predict_repurchase(spark, data_dir, str(tmp_path))
    assert_matches_sql(result_df.drop("probability"), sql.REPURCHASE_OUTCOMES, data_dir)
    scores = result_df.toPandas()
    assert scores.probability.between(0, 1).all()
    if data == "sample":
        model_auc, recency_auc = (
            compute_roc_auc(scores[score_col], scores.bought)
            for score_col in ("probability", "last_purchase")
        )
        assert model_auc > recency_auc
        assert scores.probability.mean() == pytest.approx(
            scores.bought.mean(), abs=0.05
        )
        stored_aucs = dict(
            spark.read.parquet(f"{tmp_path}/repurchase_evaluation")
            .select("ranking", "auc")
            .collect()
        )
        assert stored_aucs == pytest.approx(
            {"model": model_auc, "last_purchase": recency_auc}, abs=1e-4
        )


@parametrize_datasets
def test_segments_have_low_within_cluster_variance_and_match_saved_model(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    result_df = segment_customers(spark, data_dir, str(tmp_path))
    assert_matches_sql(result_df.drop("segment"), sql.CUSTOMER_RFM_METRICS, data_dir)
    assert collect_row_counts(
        SegmentModel.load(spark, f"{tmp_path}/segment_model").assign(
            result_df.drop("segment")
        )
    ) == collect_row_counts(result_df)
    if data == "sample":
        customers = result_df.toPandas()
        features = np.log1p(customers[list(RFM_COLUMNS)].to_numpy(float).clip(0))
        features = (features - features.mean(0)) / features.std(0)
        centroids = np.array(
            [features[customers.segment == segment].mean(0) for segment in range(5)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
        assert (squared_distances.argmin(1) == customers.segment).mean() >= 0.97
        assert ((features - centroids[customers.segment]) ** 2).sum() <= 0.35 * (
            features**2
        ).sum()


@parametrize_datasets
def test_forecast_beats_seasonal_naive_baseline(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    result_df = forecast_product_demand(spark, data_dir, str(tmp_path))
    assert_matches_sql(result_df.drop("forecast"), sql.ACTUAL_DEMAND, data_dir)
    forecasts = result_df.collect()
    assert all(0 <= row.forecast < float("inf") for row in forecasts)
    if data == "sample":
        last_week_query = "SELECT produto, data_venda FROM vendas WHERE data_venda BETWEEN '2025-09-24' AND '2025-09-30'"
        sales = run_sql(last_week_query, data_dir).to_pylist()
        naive_forecast = Counter(
            (sale["produto"], sale["data_venda"].weekday()) for sale in sales
        )
        errors = {
            "forecast": sum((row.forecast - row.actual) ** 2 for row in forecasts),
            "baseline": sum(
                (naive_forecast[row.produto, row.forecast_day.weekday()] - row.actual)
                ** 2
                for row in forecasts
            ),
        }
        assert errors["forecast"] < 0.8 * errors["baseline"]
        stored_errors_df = spark.read.parquet(f"{tmp_path}/demand_errors").select(
            "method", "squared_error"
        )
        assert dict(stored_errors_df.collect()) == pytest.approx(errors)


def test_forecast_is_robust_to_single_day_of_duplicate_uploads(spark, tmp_path):
    days = [
        date.fromisoformat(HOLDOUT_START) - timedelta(days_back)
        for days_back in range(1, 71)
    ]
    sales = [
        {"produto": "Pá", "data_venda": day, "uploaded_at": day}
        for day in days * 3 + [days[10]] * 5000
    ]
    forecasts = forecast_product_demand(
        spark, write_tables(tmp_path, vendas=sales)
    ).collect()
    assert [row.forecast for row in forecasts] == pytest.approx([3] * 28)


def test_new_product_forecast_is_proportional_to_sales(spark, tmp_path):
    days = [
        date.fromisoformat(HOLDOUT_START) - timedelta(days_back)
        for days_back in (1, 2, 3)
    ]
    sales = [
        {"produto": product, "data_venda": day, "uploaded_at": day}
        for day in days
        for product in "A" * 1000 + "B" * 10
    ]
    forecasts_df = forecast_product_demand(spark, write_tables(tmp_path, vendas=sales))
    totals = dict(forecasts_df.groupBy("produto").sum("forecast").collect())
    assert totals["A"] == pytest.approx(100 * totals["B"])
    assert totals["A"] >= 3000


@parametrize_datasets
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    query = "FROM (SELECT cliente_id, produto, data_venda::VARCHAR FROM vendas) WHERE COLUMNS(*) IS NOT NULL"
    for customer, product, day in zip(*run_sql(query, data_dir).to_pydict().values()):
        (train_purchases if day < HOLDOUT_START else holdout_purchases)[customer].add(
            product
        )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    products_by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(dict)
    for customer, rank, product in recommend_products(
        spark, data_dir, str(tmp_path)
    ).collect():
        recommendations[customer][rank] = product
    assert recommendations.keys() <= train_purchases.keys()
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        baseline = [
            product for product in products_by_popularity if product not in purchased
        ][:5]
        recommended = set(recommendations[customer].values())
        assert sorted(recommendations[customer]) == list(range(1, len(baseline) + 1))
        assert (
            len(recommended) == len(baseline)
            and recommended <= buyer_counts.keys() - purchased
        )
        hits += len(recommended & holdout_purchases[customer])
        baseline_hits += len(holdout_purchases[customer].intersection(baseline))
    assert collect_row_counts(
        spark.read.parquet(f"{tmp_path}/recommendation_hits")
    ) == {(hits, baseline_hits): 1}
    if data == "sample":
        assert hits > 1.5 * baseline_hits


@pytest.mark.parametrize(
    ("job", "keys", "prediction"),
    [
        (predict_repurchase, ["cliente_id"], "probability"),
        (forecast_product_demand, ["produto", "forecast_day"], "forecast"),
        (recommend_products, ["cliente_id", "produto"], "rank_no"),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, sample, tmp_path, job, keys, prediction
):
    train_df = read_table(spark, sample, "vendas").where(
        F.col("data_venda") < HOLDOUT_START
    )
    train_df.write.parquet(table_path(str(tmp_path), "vendas"))
    with_holdout, without_holdout = (
        dict(job(spark, data_dir).select(F.struct(*keys), prediction).collect())
        for data_dir in (sample, str(tmp_path))
    )
    assert with_holdout == pytest.approx(without_holdout, abs=1e-6)


def test_each_anomaly_type_increases_score_and_sets_main_reason(spark, tmp_path):
    normal_sale = {
        "cliente_id": 1,
        "produto": "Pá",
        "valor": 10,
        "data_venda": "2025-05-01",
        "cep": "01234000",
    }
    anomalous_values = {
        "valor": 1000,
        "produto": "PÁ ",
        "cliente_id": 7,
        "cep": "22222111",
        "data_venda": "2025-01-01",
    }
    anomalies = [{field: value} for field, value in anomalous_values.items()]
    sales = [
        normal_sale | overrides | {"id": i, "uploaded_at": "2025-05-01"}
        for i, overrides in enumerate(anomalies + [{}] * 60)
    ]
    data_dir = write_tables(
        tmp_path,
        vendas=sales,
        clientes=[{"id": 1, "estado": "QA", "uploaded_at": "2024-01-01"}],
        cep_snapshots=[
            ("01234000", None, None, "QA", "2024-01-01"),
            ("22222111", None, None, "ZK", "2024-01-01"),
        ],
    )
    scored_sales = sorted(score_unusual_sales(spark, data_dir).collect())
    assert [row.main_reason.split(":")[0] for row in scored_sales[:5]] == list(FEATURES)
    assert all(row.score > 4 for row in scored_sales[:5])
    assert {(row.score, row.main_reason) for row in scored_sales[5:]} == {(0, None)}


@pytest.mark.parametrize("data", ["awkward", "no_rows"])
def test_every_sale_gets_a_finite_score(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scores = [row.score for row in score_unusual_sales(spark, data_dir).collect()]
    assert len(scores) == read_table(spark, data_dir, "vendas").count()
    assert all(0 <= score < float("inf") for score in scores)


def test_sales_are_shuffled_once_when_dimension_tables_exceed_broadcast_threshold(
    spark, configure, tmp_path, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    cep_by_id = {record_id: f"{record_id:08}" for record_id in range(20_000)}
    base_sale = {
        "produto": "Pá",
        "valor": 10,
        "data_venda": "2025-05-01",
        "uploaded_at": "2025-05-01",
    }
    data_dir = write_tables(
        tmp_path,
        vendas=[
            base_sale | {"id": record_id, "cliente_id": record_id, "cep": cep}
            for record_id, cep in cep_by_id.items()
        ],
        clientes=[
            {"id": record_id, "estado": "QA", "uploaded_at": "2024-01-01"}
            for record_id in cep_by_id
        ],
        cep_snapshots=[
            (cep, None, None, "QA", "2024-01-01") for cep in cep_by_id.values()
        ],
    )
    build_sale_features(
        *read_tables(spark, data_dir, "vendas", "clientes", "cep_snapshots")
    ).explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    sales_shuffle_inputs = [
        columns for columns in shuffle_inputs if "data_venda" in columns
    ]
    assert len(sales_shuffle_inputs) == 1
    assert "usual" not in sales_shuffle_inputs[0]
