"""Forecast each store's daily orders."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.learning import fitting
from tillstar.model.fact import HAS_STORE, IS_DATED, IS_SALE, only
from tillstar.operators.lineage import materialize, materialize_with_metrics

# Half-life of the exponential decay used to estimate a store's level.
HALF_LIFE_DAYS = 90
# Minimum window for estimating the level of a newly opened store.
MIN_LEVEL_DAYS = 7

_CALENDAR_FEATURES = {
    "years": "day_no / 365",
    **{f"weekday_{n}": f"int(weekday(sales_day) = {n})" for n in range(7)},
    **{f"month_{n}": f"int(month(sales_day) = {n})" for n in range(1, 13)},
}


def forecast_orders(fact: DataFrame, start: date, horizon: int = 28) -> DataFrame:
    """Forecast daily orders per store for ``horizon`` days from ``start``.

    Only stores with a sale in the ``horizon`` days before ``start`` are included.

    Store-level data is too noisy to estimate seasonality, so weekday, month and trend effects are
    fitted chain-wide by Poisson regression. Each store scales that baseline by its level: the
    ratio of its recent orders to the baseline over the days since it opened.

    ``actual_orders`` is the observed count, and ``naive_orders`` repeats the days before ``start``.
    """
    orders, metrics = materialize_with_metrics(
        only(fact, IS_SALE, IS_DATED, HAS_STORE)
        .groupBy("ident_loja", F.datediff("data_emissao", F.lit(start)).alias("day_no"))
        .agg(F.count_distinct("pedido").alias("orders")),
        first_day=f"least(min(day_no), -{MIN_LEVEL_DAYS})",
    )
    history = orders.filter("day_no < 0")
    baseline = _fit_chain_baseline(history, start, metrics["first_day"], horizon)
    forecast_grid = (
        _store_levels(history, baseline)
        .filter(f"last_day >= -{horizon}")
        .withColumn("day_no", F.expr(f"explode(sequence(0, {horizon - 1}))"))
    )
    naive_forecast = history.selectExpr(
        "ident_loja", f"day_no + {horizon} AS day_no", "orders AS naive"
    )
    return (
        forecast_grid.join(baseline, "day_no")
        .join(orders, ["ident_loja", "day_no"], "left")
        .join(naive_forecast, ["ident_loja", "day_no"], "left")
        .selectExpr(
            "ident_loja",
            "sales_day",
            "level * expected AS forecast_orders",
            "coalesce(orders, 0) AS actual_orders",
            "coalesce(naive, 0) AS naive_orders",
        )
    )


def forecast_quality(forecast: DataFrame) -> fitting.QualityMetrics:
    """Compute the sum of squared errors for the model and naive forecasts, plus order totals."""
    return fitting.measure(
        forecast,
        squared_error="sum(pow(forecast_orders - actual_orders, 2))",
        naive_squared_error="sum(pow(naive_orders - actual_orders, 2))",
        forecast_total="sum(forecast_orders)",
        actual_total="sum(actual_orders)",
    )


def _fit_chain_baseline(
    history: DataFrame, start: date, first_day: int, horizon: int
) -> DataFrame:
    """Fit on days with sales and predict chain-wide ``expected`` orders for every calendar day."""
    calendar = (
        history.sparkSession.range(first_day, horizon, numPartitions=1)
        .selectExpr("int(id) AS day_no")
        .withColumn("sales_day", F.date_add(F.lit(start), "day_no"))
        .withColumns({name: F.expr(sql) for name, sql in _CALENDAR_FEATURES.items()})
    )
    daily_totals = history.groupBy("day_no").agg(F.sum("orders").alias("label"))
    # Decay weights with age so that an outlier date far in the past cannot distort the trend.
    weighted = calendar.withColumn("weight", F.expr("exp(years / 3)"))
    training_data = materialize(weighted.join(daily_totals, "day_no"))
    poisson = GeneralizedLinearRegression(
        family="poisson", regParam=0.001, maxIter=8, tol=1e-3
    )
    model = fitting.fit(poisson, training_data, list(_CALENDAR_FEATURES))
    expected = F.exp(fitting.linear_predictor(model))
    return calendar.select("day_no", "sales_day", expected.alias("expected"))


def _store_levels(history: DataFrame, baseline: DataFrame) -> DataFrame:
    decay = f"pow(2, day_no / {HALF_LIFE_DAYS})"
    cumulative = F.sum(F.expr(f"expected * {decay}")).over(
        Window.orderBy(F.desc("day_no"))
    )
    expected = baseline.filter("day_no < 0").select(
        F.expr("day_no AS opened"), cumulative.alias("since")
    )
    return (
        history.groupBy("ident_loja")
        .agg(
            F.expr(f"least(min(day_no), -{MIN_LEVEL_DAYS}) AS opened"),
            F.max("day_no").alias("last_day"),
            F.expr(f"sum(orders * {decay}) AS recent_orders"),
        )
        .join(expected, "opened")
        .selectExpr("ident_loja", "last_day", "recent_orders / since AS level")
    )
