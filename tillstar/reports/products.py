"""Product assortment and pricing reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.numeric import ratio, rounded_ratio, total
from tillstar.model.dimensions import with_category
from tillstar.model.fact import HAS_PRICE, HAS_PRODUCT, IS_DATED, IS_SALE, only
from tillstar.model.lifecycle import ANCHOR_YEAR
from tillstar.operators.lineage import materialize_with_metrics
from tillstar.operators.running import with_running_columns

# ABC class -> exclusive upper bound on the cumulative revenue percentage of higher-ranked products.
ABC_LIMITS = {"A": 80, "B": 95}
# Markdown band -> minimum selling price as a percentage of list price.
MARKDOWN_BANDS = {"to_10": 90, "to_30": 70, "to_50": 50}


def product_abc_classes(fact: DataFrame) -> DataFrame:
    """Rank products with positive net revenue and assign ABC classes by cumulative share."""
    product_revenue, metrics = materialize_with_metrics(
        only(fact, HAS_PRODUCT)
        .groupBy("sku")
        .agg(F.sum("vlr_venda").alias("revenue"))
        .filter("revenue > 0"),
        revenue="coalesce(sum(revenue), 0)",
    )
    total_revenue = f"{metrics['revenue']}BD"
    class_cases = " ".join(
        f"WHEN 100 * (cumulative - revenue) < {limit} * {total_revenue} THEN '{name}'"
        for name, limit in ABC_LIMITS.items()
    )
    ranked = with_running_columns(
        product_revenue.withColumn("descending", F.negative("revenue")),
        ["descending", "sku"],
        sums={"place": "1", "cumulative": "revenue"},
    )
    return ranked.select(
        "sku",
        "place",
        "revenue",
        ratio("cumulative", total_revenue).alias("cumulative_share"),
        F.expr(f"CASE {class_cases} ELSE 'C' END AS abc_class"),
    )


def discount_depth_bands(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate priced sales by category and discount band relative to list price."""
    markdown_cases = " ".join(
        f"WHEN 100 * preco_unit >= {percent} * preco_bruto THEN '{name}'"
        for name, percent in MARKDOWN_BANDS.items()
    )
    band = f"""
        CASE WHEN preco_unit > preco_bruto THEN 'surcharge'
             WHEN preco_unit = preco_bruto THEN 'full'
             {markdown_cases} ELSE 'over_50' END"""
    measures = {
        "lines": "1",
        "units": "qtd_venda",
        "revenue": "vlr_venda",
        "list_revenue": "vlr_venda_bruta",
        "gross_profit": "lucro_bruto",
    }
    per_product = (
        only(fact, IS_SALE, HAS_PRODUCT, HAS_PRICE)
        .groupBy("sku", F.expr(band).alias("band"))
        .agg(*(total(expr).alias(name) for name, expr in measures.items()))
    )
    return (
        with_category(per_product, products)
        .groupBy("categoria", "band")
        .agg(*(total(name).alias(name) for name in measures))
    )


def price_volume_bridge(
    fact: DataFrame, products: DataFrame, year: int = ANCHOR_YEAR
) -> DataFrame:
    """Decompose each category's year-over-year sales change into four effects.

    Products sold in both years are revalued at their prior-year average price. The change up to
    that value is the volume effect and the remainder is the price effect. New and dropped products
    account for the other two effects. The four sum exactly to the total change.
    """
    is_prior_year = f"sales_year = {year - 1}"
    is_current_year = f"sales_year = {year}"
    per_product = (
        only(fact, IS_SALE, HAS_PRODUCT, HAS_PRICE)
        .withColumn("sales_year", F.year("data_emissao"))
        .filter(f"sales_year IN ({year - 1}, {year})")
        .groupBy("sku")
        .agg(
            total("qtd_venda", is_prior_year).alias("old_units"),
            total("qtd_venda", is_current_year).alias("new_units"),
            total("vlr_venda", is_prior_year).alias("old_value"),
            total("vlr_venda", is_current_year).alias("new_value"),
        )
        .withColumn(
            "at_old_price",
            rounded_ratio("new_units * old_value", "old_units", places=4),
        )
    )
    sold_in_both_years = "old_units > 0 AND new_units > 0"
    return (
        with_category(per_product, products)
        .groupBy("categoria")
        .agg(
            total("old_value").alias(f"revenue_{year - 1}"),
            total("new_value").alias(f"revenue_{year}"),
            total("at_old_price - old_value", sold_in_both_years).alias(
                "volume_effect"
            ),
            total("new_value - at_old_price", sold_in_both_years).alias("price_effect"),
            total("new_value", "old_units = 0").alias("new_effect"),
            total("-old_value", "new_units = 0").alias("dropped_effect"),
        )
    )


def list_price_history(fact: DataFrame) -> DataFrame:
    """Build each product's list price history as consecutive validity intervals (SCD Type 2).

    The daily price is the most frequent list price among that day's sales, with ties broken by the
    highest price. An interval ends on the next observed day with a different price.
    """
    date_window = Window.partitionBy("sku").orderBy("valid_from")
    daily_prices = (
        only(fact, IS_SALE, IS_DATED, HAS_PRODUCT, "informado_preco_bruto = 'S'")
        .groupBy("sku", F.expr("data_emissao AS valid_from"), "preco_bruto")
        .agg(F.count("*").alias("lines"))
        .groupBy("sku", "valid_from")
        .agg(F.expr("max(struct(lines, preco_bruto)).preco_bruto AS list_price"))
        .withColumns(
            {
                "day_no": F.row_number().over(date_window),
                "price_before": F.lag("list_price").over(date_window),
                "all_days": F.count("*").over(Window.partitionBy("sku")),
            }
        )
    )
    return (
        daily_prices.filter("NOT list_price <=> price_before")
        .withColumn("next", F.lead(F.struct("valid_from", "day_no")).over(date_window))
        .selectExpr(
            "sku",
            "valid_from",
            "next.valid_from AS valid_to",
            "list_price",
            "coalesce(next.day_no, all_days + 1) - day_no AS observed_days",
        )
    )
