"""Predict next-year customer churn and spend.

Both models use year-end customer snapshots. They are trained on the snapshot from two years ago,
labelled with the following year's outcome, and then score last year's snapshot.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numeric import total
from tillstar.learning import fitting
from tillstar.model.fact import HAS_CUSTOMER, IS_DATED, IS_RETURN, IS_SALE, only
from tillstar.model.lifecycle import ANCHOR_YEAR
from tillstar.operators.lineage import materialize

# Counts are log-transformed and durations are capped at two years, so that neither a shared
# walk-in customer code nor a growing history skews the model.
_CHURN_FEATURES = {
    "log_revenue": "log1p(revenue)",
    "log_visits": "log1p(visits)",
    "log_visits_half_year": "log1p(visits_half_year)",
    "log_visits_quarter": "log1p(visits_quarter)",
    "log_visits_year_before": "log1p(visits_year_before)",
    "recency": "least(days_since_sale, 365) / 365",
    "tenure": "least(days_known, 730) / 365",
    "discounted_share": "discounted / lines",
    "returned_share": "returns / lines",
}
# Spend features are untransformed, so predictions scale linearly for customers of any size.
_SPEND_FEATURES = ("revenue", "visits", "visits_half_year")


def predict_churn(
    fact: DataFrame, model_path: str, year: int = ANCHOR_YEAR
) -> DataFrame:
    """Predict the probability that each prior-year buyer has no positive net revenue in ``year``.

    The model is saved to ``model_path``, which must not exist yet, and reloaded for scoring.
    """
    training_data, scoring_data = _year_end_snapshots(fact, year)
    _fit_churn(training_data).save(model_path)
    saved_model = PipelineModel.load(model_path)
    scored = scoring_data.withColumn(
        "churn_probability", fitting.predicted_probability(saved_model)
    )
    return scored.selectExpr(
        "codigo_cliente", "churn_probability", "next_revenue <= 0 AS lost"
    )


def churn_quality(predictions: DataFrame) -> fitting.QualityMetrics:
    """Evaluate the output of ``predict_churn`` against actual churn."""
    return fitting.evaluate_classifier(predictions, "churn_probability", "lost")


def predict_value(fact: DataFrame, year: int = ANCHOR_YEAR) -> DataFrame:
    """Predict each prior-year buyer's expected net revenue in ``year``.

    The prediction is the retention probability times the expected spend if retained.
    """
    training_data, scoring_data = _year_end_snapshots(fact, year)
    # Spend variance grows with the number of visits; the sample weights compensate for this.
    retained = training_data.filter("next_revenue > 0").selectExpr(
        "*", "next_revenue AS label", "1 / (1 + visits + double(revenue)) AS weight"
    )
    spend_model = fitting.fit(
        LinearRegression(regParam=0.01), retained, _SPEND_FEATURES
    )
    scored = scoring_data.withColumn(
        "churn", fitting.predicted_probability(_fit_churn(training_data))
    )
    return scored.withColumn("spend", fitting.linear_predictor(spend_model)).selectExpr(
        "codigo_cliente",
        f"revenue AS revenue_{year - 1}",
        f"next_revenue AS revenue_{year}",
        f"(1 - churn) * greatest(spend, 0) AS predicted_{year}",
    )


def value_quality(predictions: DataFrame) -> fitting.QualityMetrics:
    """Compute revenue totals and Spearman rank correlation for the output of ``predict_value``.

    The rank correlation of prior-year revenue is included as a baseline.
    """
    renamed = predictions.toDF("codigo_cliente", "before", "actual", "predicted")
    totals = fitting.measure(
        renamed, predicted_total="sum(predicted)", true_total="double(sum(actual))"
    )
    return totals | fitting.measure(
        fitting.mean_ranks(renamed, "codigo_cliente"),
        rank_correlation=fitting.correlation("predicted", "actual"),
        rank_correlation_of_last_year=fitting.correlation("before", "actual"),
    )


def _fit_churn(training_data: DataFrame) -> PipelineModel:
    labelled = training_data.withColumn("label", F.expr("next_revenue <= 0"))
    return fitting.fit_classifier(labelled, list(_CHURN_FEATURES))


def _year_end_snapshots(fact: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Return year-end feature snapshots for the buyers of ``year - 2`` and of ``year - 1``.

    Only ``next_revenue`` uses data from after the snapshot date.
    """
    daily_activity = (
        only(fact, HAS_CUSTOMER, IS_DATED)
        .groupBy("codigo_cliente", "data_emissao")
        .agg(
            F.sum("vlr_venda").alias("net"),
            F.count("*").alias("lines"),
            F.expr(f"bool_or({IS_SALE}) AS sold"),
            F.expr("count_if(possui_desconto = 'S') AS discounted"),
            F.expr(f"count_if({IS_RETURN}) AS returns"),
        )
        .withColumn("view_year", F.expr(f"explode(array({year - 2}, {year - 1}))"))
        .withColumn("years_back", F.expr("view_year - year(data_emissao)"))
        .withColumn(
            "days_back", F.expr("datediff(make_date(view_year, 12, 31), data_emissao)")
        )
    )
    snapshots = materialize(
        daily_activity.groupBy("codigo_cliente", "view_year")
        .agg(
            total("net", "years_back = -1").alias("next_revenue"),
            total("net", "years_back = 0").alias("revenue"),
            *(
                total(n, "years_back = 0").alias(n)
                for n in ("lines", "discounted", "returns")
            ),
            F.expr("count_if(sold AND years_back = 0) AS visits"),
            F.expr("count_if(sold AND years_back = 1) AS visits_year_before"),
            F.expr(
                "count_if(sold AND days_back BETWEEN 0 AND 183) AS visits_half_year"
            ),
            F.expr("count_if(sold AND days_back BETWEEN 0 AND 91) AS visits_quarter"),
            F.expr(
                "min(if(sold AND days_back >= 0, days_back, NULL)) AS days_since_sale"
            ),
            F.max("days_back").alias("days_known"),
        )
        .filter("revenue > 0")
        .withColumns({name: F.expr(sql) for name, sql in _CHURN_FEATURES.items()})
    )
    return snapshots.filter(f"view_year = {year - 2}"), snapshots.filter(
        f"view_year = {year - 1}"
    )
