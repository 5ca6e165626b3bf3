"""Entry points for running the machine learning models on a data folder.

Predictions are written to ``output_dir``, or under the cluster's shared folder by default.
Quality metrics are logged and saved in the output table's metadata.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.learning import categories, clusters, elasticity, forecast, outlook
from tillstar.learning.fitting import publish
from tillstar.learning.recommendations import Recommender
from tillstar.learning.return_risk import return_risk_quality, score_return_risk
from tillstar.model import queries as model
from tillstar.model.inputs import load_fact_and_products
from tillstar.sources.datasets import read_staging
from tillstar.sources.folders import resolve_output_folder
from tillstar.sources.tables import StoredTable

FORECAST_START = date(2025, 3, 1)


def churn_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which prior-year buyers will churn in the anchor year."""
    table = _output_table(spark, output_dir, "churn_prediction")
    model_path = f"{table.path}_models/{uuid.uuid4().hex}"
    scores = outlook.predict_churn(model.fact_sales(spark, data_dir), model_path)
    return publish(scores, table, outlook.churn_quality, model=model_path)


def customer_value_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each prior-year buyer's net revenue in the anchor year."""
    predictions = outlook.predict_value(model.fact_sales(spark, data_dir))
    return publish(
        predictions,
        _output_table(spark, output_dir, "customer_value"),
        outlook.value_quality,
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign customers to five behavioural clusters and write the sizes and centres to a table."""
    clustered = clusters.cluster_customers(model.fact_sales(spark, data_dir))
    _output_table(spark, output_dir, "cluster_centres").replace(
        clusters.cluster_centres(clustered)
    )
    return clustered.select("codigo_cliente", "cluster_id")


def product_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten products that each customer has not bought yet."""
    recommender = Recommender(model.fact_sales(spark, data_dir))
    table = _output_table(spark, output_dir, "product_recommendations")
    return publish(recommender.recommend(), table, recommender.quality)


def category_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every product's category, to impute missing values and cross-check known ones."""
    predictions = categories.impute_categories(read_staging(spark, data_dir))
    table = _output_table(spark, output_dir, "category_imputation")
    return publish(predictions, table, categories.imputation_quality)


def store_sales_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each store's daily orders over four weeks for staff planning."""
    orders = forecast.forecast_orders(model.fact_sales(spark, data_dir), FORECAST_START)
    table = _output_table(spark, output_dir, "store_sales_forecast")
    return publish(orders, table, forecast.forecast_quality).drop("naive_orders")


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity of demand from markdowns."""
    return elasticity.price_elasticity(*load_fact_and_products(spark, data_dir))


def return_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the return risk of each sale in the anchor year."""
    scores = score_return_risk(read_staging(spark, data_dir))
    return publish(
        scores, _output_table(spark, output_dir, "return_risk"), return_risk_quality
    )


def _output_table(
    spark: SparkSession, output_dir: str | None, name: str
) -> StoredTable:
    return StoredTable(spark, f"{resolve_output_folder(spark, output_dir)}/{name}")
