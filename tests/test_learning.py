"""Tests for the ML models: holdout accuracy and absence of data leakage."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same, rows, run_sql
from tests.odd_data import make_edge_case_tables, write_tables
from tillstar.definitions import definition
from tillstar.learning import queries
from tillstar.registry import get_package_queries
from tillstar.sources.tables import StoredTable

pytestmark = pytest.mark.usefixtures("side_by_side")

LINES_SQL = f"({definition('model.lines')})"
# Maps each model to the start date of its holdout period and its prediction columns.
CUT_OFFS = {
    "churn_prediction": ("2024-01-01", ["codigo_cliente", "churn_probability"]),
    "customer_value_prediction": ("2024-01-01", ["codigo_cliente", "predicted_2024"]),
    "store_sales_forecast": (
        "2025-03-01",
        ["ident_loja", "sales_day", "forecast_orders"],
    ),
    "product_recommendations": (
        "2025-01-01",
        ["codigo_cliente", "place", "sku", "score"],
    ),
}


def read_quality_metrics(spark, table_dir) -> dict:
    return StoredTable(spark, table_dir).version().notes["quality"]


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def purchases_by_customer(data_dir: str, date_filter: str) -> dict[str, set[str]]:
    purchases = run_sql(
        f"""SELECT customer, list(DISTINCT cd_sku) FROM {LINES_SQL}
        WHERE known AND kind = 'sale' AND cd_sku IS NOT NULL AND {date_filter} GROUP BY 1""",
        data_dir,
    )
    return {customer: set(skus) for customer, skus in rows(purchases)}


def test_churn_meets_auc_and_calibration_thresholds(spark, data_dirs, tmp_path):
    result = queries.churn_prediction(spark, data_dirs["sf0.01"], tmp_path)
    expected_sql = f"""SELECT codigo_cliente, comprou_2024 = 'N' AS lost
        FROM ({definition("model.customer_lifecycle")})
        WHERE comprou_2023 = 'S' AND codigo_cliente <> 'Não Informado'"""
    assert_same(
        result.drop("churn_probability"), run_sql(expected_sql, data_dirs["sf0.01"])
    )
    scores = result.toPandas()
    auc = roc_area(scores.churn_probability, scores.lost)
    assert (
        auc >= 0.66 and abs(scores.churn_probability.mean() - scores.lost.mean()) <= 0.1
    )
    metrics = read_quality_metrics(spark, tmp_path / "churn_prediction")
    assert metrics["roc_area"] == pytest.approx(auc, abs=0.005)


def test_customer_value_rank_correlation_beats_prior_year_baseline(
    spark, data_dirs, tmp_path
):
    result = queries.customer_value_prediction(spark, data_dirs["sf0.01"], tmp_path)
    values = result.drop("codigo_cliente").toPandas().astype(float)
    correlation = values.rank().corr().revenue_2024
    assert correlation.predicted_2024 > correlation.revenue_2023
    assert values.predicted_2024.min() >= 0
    assert 0.5 <= values.predicted_2024.sum() / values.revenue_2024.sum() <= 2
    metrics = read_quality_metrics(spark, tmp_path / "customer_value")
    assert metrics["rank_correlation"] == pytest.approx(correlation.predicted_2024)
    assert metrics["rank_correlation_of_last_year"] == pytest.approx(
        correlation.revenue_2023
    )


def test_return_risk_meets_auc_and_calibration_thresholds(spark, data_dirs, tmp_path):
    result = queries.return_risk(spark, data_dirs["sf0.01"], tmp_path)
    expected_sql = f"""
        SELECT id_item, bool_or(kind = 'return') OVER (PARTITION BY cd_order, cd_sku) AS returned
        FROM {LINES_SQL} WHERE cd_order || cd_sku IS NOT NULL
        QUALIFY kind = 'sale' AND year(day) = 2024"""
    assert_same(
        result.drop("return_probability"), run_sql(expected_sql, data_dirs["sf0.01"])
    )
    scores = result.toPandas()
    auc = roc_area(scores.return_probability, scores.returned)
    assert (
        auc >= 0.6
        and 0.5 <= scores.return_probability.mean() / scores.returned.mean() <= 2
    )
    assert read_quality_metrics(spark, tmp_path / "return_risk")[
        "roc_area"
    ] == pytest.approx(auc, abs=0.005)


def test_clusters_are_compact_and_converged(spark, data_dirs, tmp_path):
    features = run_sql(
        f"""SELECT customer, ln(1 + (max(max(day)) OVER () - max(day))) AS recency,
                   ln(1 + count(DISTINCT day)) AS frequency,
                   ln(1 + greatest(sum(revenue), 0)) AS spend, avg(discounted::INT) AS discounts
        FROM {LINES_SQL} WHERE known AND kind = 'sale' AND day IS NOT NULL GROUP BY 1""",
        data_dirs["sf0.01"],
    )
    points = features.to_pandas().set_index("customer")
    points = (points - points.mean()) / points.std(ddof=0)
    assignments = pd.Series(
        dict(rows(queries.customer_clusters(spark, data_dirs["sf0.01"], tmp_path)))
    )
    assert sorted(assignments.index) == sorted(points.index)
    cluster_ids = assignments[points.index].to_numpy()
    centroids = points.groupby(cluster_ids).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (
        distances[np.arange(len(cluster_ids)), cluster_ids].sum() <= 0.45 * points.size
    )
    centroids_df = StoredTable(spark, tmp_path / "cluster_centres").read()
    assert_same(
        centroids_df.select("cluster_id", "customers"),
        assignments.value_counts().items(),
    )


@pytest.mark.parametrize("data", ["odd", "sf0.01"])
def test_recommendations_exclude_purchases_and_beat_popularity_baseline(
    spark, data_dirs, tmp_path, data
):
    result = queries.product_recommendations(spark, data_dirs[data], tmp_path)
    purchased = purchases_by_customer(data_dirs[data], "year(day) < 2025")
    buyer_counts = Counter(sku for skus in purchased.values() for sku in skus)
    popular_skus = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    recs = {customer: {} for customer in purchased}
    for customer, rank, sku, score in rows(result):
        assert score <= min(recs[customer].values(), default=math.inf)
        recs[customer][sku] = score
        assert (
            rank == len(recs[customer])
            and sku in buyer_counts
            and sku not in purchased[customer]
        )
    assert all(
        len(recs[c]) == min(10, len(buyer_counts) - len(purchased[c]))
        for c in purchased
    )

    evaluated = hits = baseline_hits = 0
    for customer, holdout_skus in purchases_by_customer(
        data_dirs[data], "year(day) >= 2025"
    ).items():
        if customer in purchased and holdout_skus - purchased[customer]:
            evaluated += 1
            hits += not holdout_skus.isdisjoint(recs[customer])
            candidates = [sku for sku in popular_skus if sku not in purchased[customer]]
            baseline_hits += not holdout_skus.isdisjoint(candidates[:10])
    metrics = read_quality_metrics(spark, tmp_path / "product_recommendations")
    assert list(metrics.values()) == pytest.approx(
        [evaluated, hits / evaluated, baseline_hits / evaluated]
    )
    # The edge-case data is random, so it has no customer preferences to learn.
    assert data == "odd" or hits >= 1.2 * baseline_hits


def test_imputation_recovers_held_out_categories(spark, data_dirs, tmp_path):
    products = queries.category_imputation(
        spark, data_dirs["sf0.01"], tmp_path
    ).toPandas()
    assert (
        products.predicted_category.notna().all()
        and products.confidence.between(0, 1).all()
    )
    labelled = products.dropna()
    accuracy = (labelled.known_category == labelled.predicted_category).mean()
    assert len(labelled) >= 300 and accuracy >= 0.7
    assert read_quality_metrics(spark, tmp_path / "category_imputation")[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_product_category_does_not_leak_into_its_own_prediction(
    spark, data_dirs, tmp_path
):
    lines = make_edge_case_tables()["sales_raw"]
    relabelled = [
        row | {"ds_category": "Zíper"} if row["cd_sku"] == "K3" else row
        for row in lines
    ]
    before, after = (
        queries.category_imputation(spark, data_dir).where("sku = 'K3'").first()
        for data_dir in (data_dirs["odd"], write_tables(tmp_path, sales_raw=relabelled))
    )
    assert after.known_category == "Zíper" and before[2:] == after[2:]


def test_forecast_beats_four_week_seasonal_naive_baseline(spark, data_dirs, tmp_path):
    result = queries.store_sales_forecast(spark, data_dirs["sf0.1"], tmp_path)
    daily_orders = run_sql(
        f"""SELECT store, day, count(DISTINCT cd_order) FROM {LINES_SQL}
        WHERE kind = 'sale' AND store IS NOT NULL AND year(day) = 2025 GROUP BY 1, 2""",
        data_dirs["sf0.1"],
    )
    orders = {(store, day): count for store, day, count in rows(daily_orders)}
    forecast = result.toPandas()
    keys = list(zip(forecast.ident_loja, forecast.sales_day))
    open_stores = {store for store, day in orders if day.month == 2}
    assert forecast.groupby("ident_loja").size().to_dict() == dict.fromkeys(
        open_stores, 28
    )
    assert list(forecast.actual_orders) == [orders.get(key, 0) for key in keys]
    naive = [orders.get((store, day.replace(month=2)), 0) for store, day in keys]
    errors = [
        ((forecast.actual_orders - pred) ** 2).sum()
        for pred in (forecast.forecast_orders, naive)
    ]
    assert errors[0] < errors[1] and forecast.forecast_orders.min() >= 0
    assert forecast.forecast_orders.sum() == pytest.approx(
        forecast.actual_orders.sum(), rel=0.25
    )
    metrics = read_quality_metrics(spark, tmp_path / "store_sales_forecast")
    assert [metrics["squared_error"], metrics["naive_squared_error"]] == pytest.approx(
        errors
    )


@pytest.mark.parametrize("name", CUT_OFFS)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, data_dirs, tmp_path, name
):
    (cutoff, columns), full_dir = CUT_OFFS[name], data_dirs["sf0.001"]
    train_rows = run_sql(
        f"FROM {LINES_SQL} WHERE day < '{cutoff}'", full_dir
    ).to_pylist()
    train_dir = write_tables(tmp_path, sales_raw=train_rows)
    predict = getattr(queries, name)
    assert_same(
        predict(spark, train_dir).select(columns),
        predict(spark, full_dir).select(columns),
    )


def test_return_risk_is_independent_of_other_holdout_lines(spark, data_dirs, tmp_path):
    full_dir = data_dirs["sf0.001"]
    subset = run_sql(
        f"FROM {LINES_SQL} WHERE year(day) < 2024 OR kind = 'sale' AND id_item % 2",
        full_dir,
    )
    subset_scores = queries.return_risk(
        spark, write_tables(tmp_path, sales_raw=subset.to_pylist())
    )
    expected = queries.return_risk(spark, full_dir).where("id_item % 2 = 1")
    assert_same(subset_scores.drop("returned"), expected.drop("returned"))


@pytest.mark.parametrize("name", get_package_queries("learning"))
@pytest.mark.parametrize("data", ["odd", "empty"])
def test_predictions_are_finite_on_edge_case_data(spark, data_dirs, name, data):
    result = getattr(queries, name)(spark, data_dirs[data])
    numeric_columns = [
        column for column, dtype in result.dtypes if dtype in ("double", "int")
    ]
    values = result.select(numeric_columns).toPandas().astype(float)
    assert values.empty == (data == "empty") and np.isfinite(values).all(axis=None)
