"""Store performance reports. Lines missing a date, store or province are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.numeric import growth, ratio, total
from tillstar.model.fact import (
    HAS_PRODUCT,
    HAS_STORE,
    IS_COUNTED,
    IS_DATED,
    IS_SALE,
    only,
)
from tillstar.operators.joins import lookup_join


def store_scorecard(fact: DataFrame) -> DataFrame:
    """Compute revenue, revenue rank, margin, average ticket and return rate per store and year."""
    by_store_year = _filter_store_lines(fact).groupBy(
        F.year("data_emissao").alias("sales_year"), "ident_loja"
    )
    # Count distinct orders separately to avoid shuffling partial sums for every order.
    orders = by_store_year.agg(
        F.expr(f"count(DISTINCT if({IS_SALE}, pedido, NULL)) AS orders")
    )
    amounts = by_store_year.agg(
        total("vlr_venda").alias("revenue"),
        total("lucro_bruto").alias("gross_profit"),
        total("vlr_venda", IS_SALE).alias("sold_value"),
        total("quantidade", IS_SALE).alias("sold_units"),
        total("qtd_devolucao").alias("returned_units"),
    )
    store_metrics = lookup_join(orders, amounts, ["sales_year", "ident_loja"])
    rank_window = Window.partitionBy("sales_year").orderBy(F.desc("revenue"))
    return store_metrics.withColumns(
        {
            "margin_pct": ratio("100 * gross_profit", "revenue"),
            "average_ticket": ratio("sold_value", "orders"),
            "return_rate": ratio("returned_units", "sold_units"),
            "revenue_rank": F.rank().over(rank_window).cast("bigint"),
        }
    ).drop("sold_value", "sold_units", "returned_units")


def same_store_growth(fact: DataFrame) -> DataFrame:
    """Compute monthly year-over-year growth for stores with sales in that month of both years."""
    prior_year_window = (
        Window.partitionBy("ident_loja", F.month("sales_month"))
        .orderBy(F.year("sales_month"))
        .rangeBetween(-1, -1)
    )
    return (
        _filter_store_lines(fact)
        .groupBy("ident_loja", month_start("data_emissao").alias("sales_month"))
        .agg(
            total("vlr_venda").alias("revenue"),
            F.expr(f"bool_or({IS_SALE}) AS was_open"),
        )
        .filter("was_open")
        .withColumn("revenue_prior_year", F.sum("revenue").over(prior_year_window))
        .filter("revenue_prior_year IS NOT NULL")
        .groupBy("sales_month")
        .agg(
            F.count("*").alias("stores"),
            total("revenue").alias("revenue"),
            total("revenue_prior_year").alias("revenue_prior_year"),
        )
        .withColumn("growth", growth("revenue", "revenue_prior_year"))
    )


def store_daily_trend(fact: DataFrame) -> DataFrame:
    """Compute daily revenue per store with rolling and month-to-date totals.

    Also include revenue for the same weekday of the prior year (364 days earlier).
    """
    daily_revenue = (
        _filter_store_lines(fact)
        .groupBy("ident_loja", F.expr("data_emissao AS sales_day"))
        .agg(total("vlr_venda").alias("revenue"))
    )
    date_window = Window.partitionBy("ident_loja").orderBy("day_no")
    windows = {
        "revenue_7d": date_window.rangeBetween(-6, 0),
        "revenue_28d": date_window.rangeBetween(-27, 0),
        "revenue_mtd": Window.partitionBy(
            "ident_loja", month_start("sales_day")
        ).orderBy("day_no"),
        "revenue_364_days_ago": date_window.rangeBetween(-364, -364),
    }
    return (
        daily_revenue.withColumn("day_no", F.unix_date("sales_day"))
        .withColumns(
            {name: F.sum("revenue").over(window) for name, window in windows.items()}
        )
        .drop("day_no")
    )


def top_products_per_store(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by net revenue per store and year, breaking ties by lowest SKU.

    The rank filter directly follows the window, so each task keeps only its local top N rows
    before the shuffle.
    """
    rank_window = Window.partitionBy("sales_year", "ident_loja").orderBy(
        F.desc("revenue"), "sku"
    )
    return (
        only(_filter_store_lines(fact), HAS_PRODUCT)
        .groupBy(F.year("data_emissao").alias("sales_year"), "ident_loja", "sku")
        .agg(total("qtd_venda").alias("units"), total("vlr_venda").alias("revenue"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select("sales_year", "ident_loja", "place", "sku", "units", "revenue")
    )


def _filter_store_lines(fact: DataFrame) -> DataFrame:
    return only(fact, IS_COUNTED, IS_DATED, HAS_STORE)
