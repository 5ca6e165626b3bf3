"""Cohort retention and repeat purchase reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.numeric import ratio, total
from tillstar.model.customers import RETENTION_HORIZONS, aggregate_customer_activity
from tillstar.model.fact import HAS_CUSTOMER, IS_DATED, IS_SALE, only
from tillstar.model.orders import daily_purchase_gaps


def cohort_retention(
    fact: DataFrame, horizons: Sequence[int] = RETENTION_HORIZONS
) -> DataFrame:
    """Compute retention at each horizon by the month customers were first seen."""
    stack_args = ", ".join(f"{days}, customers, retained_{days}" for days in horizons)
    return (
        aggregate_customer_activity(fact)
        .groupBy(month_start("first_day").alias("cohort_month"))
        .agg(F.count("*").alias("customers"), *_retention_counts(horizons))
        .selectExpr(
            "cohort_month",
            f"stack({len(horizons)}, {stack_args}) AS (horizon_days, customers, retained)",
        )
        .withColumn("retention_rate", ratio("retained", "customers"))
    )


def retention_by_first_store(
    fact: DataFrame, horizons: Sequence[int] = (90, 365)
) -> DataFrame:
    """Compute chain-wide retention and lifetime revenue, grouped by the customer's first store."""
    return (
        aggregate_customer_activity(fact, F.sum("vlr_venda").alias("revenue"))
        .groupBy(F.expr("ident_loja_primeira_compra AS ident_loja"))
        .agg(
            F.count("*").alias("customers"),
            *_retention_counts(horizons),
            total("revenue").alias("lifetime_revenue"),
        )
    )


def cohort_activity_matrix(fact: DataFrame) -> DataFrame:
    """Aggregate active customers and sales revenue by first sale month and months elapsed."""
    cohort_activity = (
        _filter_customer_sales(fact)
        .groupBy("codigo_cliente", month_start("data_emissao").alias("sales_month"))
        .agg(F.sum("vlr_venda").alias("revenue"))
        .withColumn(
            "cohort_month",
            F.min("sales_month").over(Window.partitionBy("codigo_cliente")),
        )
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(sales_month, cohort_month)) AS months_since"),
        )
        .agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
    )
    running_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return cohort_activity.withColumns(
        {
            "cohort_size": F.first("active_customers").over(running_window),
            "cumulative": F.sum("revenue").over(running_window),
        }
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "revenue",
        ratio("cumulative", "cohort_size").alias("cumulative_revenue_per_customer"),
    )


def purchase_gap_percentiles(
    fact: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90)
) -> DataFrame:
    """Compute exact percentiles of the days between purchases from a per-year histogram."""
    histogram = (
        daily_purchase_gaps(fact)
        .selectExpr(
            "year(data_emissao) AS sales_year",
            "stack(2, 0, zero_gaps, opening_gap, 1L) AS (days, gaps)",
        )
        .filter("days IS NOT NULL AND gaps > 0")
        .groupBy("sales_year", "days")
        .agg(F.sum("gaps").alias("gaps"))
    )
    year_window = Window.partitionBy("sales_year")
    return (
        histogram.withColumn("at_most", F.sum("gaps").over(year_window.orderBy("days")))
        .withColumn("in_year", F.sum("gaps").over(year_window))
        .groupBy("sales_year")
        .agg(
            F.sum("gaps").alias("gaps"),
            ratio("sum(days * gaps)", "sum(gaps)").alias("mean_days"),
            *(
                F.expr(
                    f"min(if(100 * at_most >= {p} * in_year, days, NULL)) AS p{p}_days"
                )
                for p in percentiles
            ),
        )
    )


def rolling_active_customers(
    fact: DataFrame, lookback_days: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Compute the exact distinct count of buyers in the last N days, for each day with a sale.

    A customer enters the count on a sale day with no other sale in the previous N - 1 days, and
    exits N days after a sale day with none in the next N - 1 days. The active count is cumulative
    entries minus cumulative exits.
    """
    daily_counts = (
        _collect_sale_days(fact)
        .selectExpr("days", "posexplode(days) AS (index, sales_day)")
        .withColumn("pause_before", F.expr("datediff(sales_day, get(days, index - 1))"))
        .withColumn("pause_after", F.expr("datediff(get(days, index + 1), sales_day)"))
        .groupBy("sales_day")
        .agg(
            F.count("*").alias("active_1"),
            F.expr("count_if(pause_before IS NULL) AS first_time"),
            *(
                F.expr(
                    f"count_if(coalesce({gap_col} >= {days}, true)) AS {event}_{days}"
                )
                for days in lookback_days
                for event, gap_col in (
                    ("enter", "pause_before"),
                    ("leave", "pause_after"),
                )
            ),
        )
    )
    date_window = Window.orderBy(F.unix_date("sales_day"))

    def count_active(days: int) -> Column:
        expired_window = date_window.rangeBetween(Window.unboundedPreceding, -days)
        entries = F.sum(f"enter_{days}").over(date_window)
        exits = F.zeroifnull(F.sum(f"leave_{days}").over(expired_window))
        return (entries - exits).alias(f"active_{days}")

    return daily_counts.select(
        "sales_day", "active_1", *map(count_active, lookback_days), "first_time"
    )


def repurchase_survival(fact: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of time to a second sale day, by year of first sale.

    Customers with no repeat purchase are right-censored at the latest sale day in the data.
    """
    outcomes = (
        _collect_sale_days(fact)
        .groupBy(
            F.expr("year(days[0]) AS cohort_year"),
            F.expr("datediff(get(days, 1), days[0]) AS came_back_after"),
            F.expr("if(size(days) = 1, days[0], NULL) AS waiting_since"),
        )
        .agg(
            F.count("*").alias("customers"), F.expr("max(array_max(days)) AS last_day")
        )
    )
    # The unpartitioned window is safe: only a few rows per date, regardless of customer count.
    censored_days = F.datediff(
        F.max("last_day").over(Window.partitionBy()), "waiting_since"
    )
    durations = (
        outcomes.withColumn(
            "duration_days", F.coalesce("came_back_after", censored_days)
        )
        .groupBy("cohort_year", "duration_days")
        .agg(
            F.sum("customers").alias("customers"),
            total("customers", "came_back_after IS NOT NULL").alias("repurchases"),
        )
    )
    cohort_window = Window.partitionBy("cohort_year")
    at_risk = F.sum("customers").over(cohort_window.orderBy(F.desc("duration_days")))
    survival = F.product(F.expr("1 - repurchases / at_risk")).over(
        cohort_window.orderBy("duration_days")
    )
    return (
        durations.select(
            "cohort_year", "duration_days", at_risk.alias("at_risk"), "repurchases"
        )
        .filter("repurchases > 0")
        .withColumn("survival", survival)
    )


def _retention_counts(horizons: Sequence[int]) -> list[Column]:
    return [
        F.expr(f"count_if(days_to_repeat <= {days}) AS retained_{days}")
        for days in horizons
    ]


def _filter_customer_sales(fact: DataFrame) -> DataFrame:
    return only(fact, IS_SALE, HAS_CUSTOMER, IS_DATED)


def _collect_sale_days(fact: DataFrame) -> DataFrame:
    """Collect each customer's distinct sale dates into a sorted ``days`` array.

    The array size is bounded by the date range of the data.
    """
    days = F.sort_array(F.collect_set("data_emissao")).alias("days")
    return _filter_customer_sales(fact).groupBy("codigo_cliente").agg(days)
