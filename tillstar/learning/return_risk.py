"""Predict the probability that a sale is returned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.learning import fitting
from tillstar.model.fact import (
    HAS_ORDER,
    HAS_PRODUCT,
    IS_RETURN,
    IS_SALE,
    only,
    with_fact_columns,
)
from tillstar.model.lifecycle import ANCHOR_YEAR
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialize, materialize_with_metrics

# Grouping keys for the historical return rate features.
_HISTORY_KEYS = ("sku", "codigo_cliente", "ds_category", "loja")
# Smoothing pseudocount of returns, which shrinks keys with little history toward the base rate.
PRIOR_RETURNS = 3
_SALE_FEATURES = {
    "markdown": "least(greatest(1 - try_divide(double(preco_unit), double(preco_bruto)), 0), 1)",
    "log_price": "log1p(greatest(preco_unit, 0))",
    "log_units": "ln(qtd_venda)",
}


def score_return_risk(staging: DataFrame, year: int = ANCHOR_YEAR) -> DataFrame:
    """Score each sale in ``year`` with the probability of a return for its order code and product.

    Features are the sale's price, markdown and quantity, plus the return rates of its product,
    customer, category and store in earlier years. The model is trained on the previous year's
    sales with the same features, using only returns dated before ``year``.
    """
    history_filters = {cutoff: f"sales_year < {cutoff}" for cutoff in (year - 1, year)}
    sales, base_rates = materialize_with_metrics(
        _labelled_sales(staging, year),
        **{
            str(cutoff): f"coalesce(avg(if({predicate}, int(known_return), NULL)), 0)"
            for cutoff, predicate in history_filters.items()
        },
    )
    features_df = sales.filter(f"sales_year >= {year - 1}")
    for column in _HISTORY_KEYS:
        log_ratios_sql = ", ".join(
            f"ln((count_if({predicate} AND known_return) + {PRIOR_RETURNS})"
            f" / (count_if({predicate}) * {base_rates[str(cutoff)]!r}D + {PRIOR_RETURNS}))"
            for cutoff, predicate in history_filters.items()
        )
        return_history = sales.groupBy(column).agg(
            F.expr(f"array({log_ratios_sql}) AS by_year")
        )
        features_df = lookup_join(features_df, return_history, column).selectExpr(
            *features_df.columns, f"by_year[sales_year - {year - 1}] AS {column}_record"
        )
    features_df = materialize(features_df.drop(*_HISTORY_KEYS))

    feature_cols = [*_SALE_FEATURES, *(f"{column}_record" for column in _HISTORY_KEYS)]
    train_df = features_df.filter(f"sales_year < {year}").withColumnRenamed(
        "known_return", "label"
    )
    model = fitting.fit_classifier(train_df, feature_cols)
    current_df = features_df.filter(f"sales_year = {year}")
    scored_df = current_df.withColumn(
        "return_probability", fitting.predicted_probability(model)
    )
    return scored_df.select("id_item", "return_probability", "returned")


def return_risk_quality(scores: DataFrame) -> fitting.QualityMetrics:
    """Evaluate the predictions of ``score_return_risk`` against actual returns."""
    return fitting.evaluate_classifier(scores, "return_probability", "returned")


def _labelled_sales(staging: DataFrame, year: int) -> DataFrame:
    """Label sales through ``year`` with ``returned`` (ever) and ``known_return`` (before it)."""
    line_items = only(with_fact_columns(staging), HAS_ORDER, HAS_PRODUCT)
    line_items = line_items.withColumn("sales_year", F.year("data_emissao"))
    returns = (
        only(line_items, IS_RETURN)
        .groupBy("pedido", "sku")
        .agg(F.expr(f"count_if(sales_year < {year}) > 0 AS known_return"))
    )
    sales = only(line_items, IS_SALE, f"sales_year <= {year}")
    return lookup_join(sales, returns, ["pedido", "sku"]).selectExpr(
        "id_item",
        "sales_year",
        *_HISTORY_KEYS,
        *(f"{sql} AS {name}" for name, sql in _SALE_FEATURES.items()),
        "known_return IS NOT NULL AS returned",
        "known_return <=> true AS known_return",
    )
