"""Missing cost imputation and price outlier detection."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.numeric import money
from tillstar.model.fact import (
    HAS_PRICE,
    HAS_PRODUCT,
    IS_COUNTED,
    IS_DATED,
    IS_SALE,
    only,
)
from tillstar.operators.joins import lookup_join
from tillstar.operators.quantiles import exact_quantiles

_HAS_COST = "informado_preco_custo = 'S'"


def backfill_costs(fact: DataFrame) -> DataFrame:
    """Impute missing costs for sales and returns, which would otherwise show a 100% margin.

    Use the product's last line with a cost on or before the same day, falling back to its first
    later one. The donor line is resolved once per product and day, then joined to the lines.
    """
    donor_id = f"if({_HAS_COST}, id_item, NULL)"
    daily_costs = (
        only(fact, IS_DATED, HAS_PRODUCT)
        .groupBy("sku", "data_emissao")
        .agg(
            F.expr(f"bool_or(NOT {_HAS_COST}) AS in_need"),
            *(
                F.expr(
                    f"if({agg}({donor_id}) IS NULL, NULL, named_struct('id', {agg}({donor_id}),"
                    f" 'cost', {agg}_by(preco_custo, {donor_id}))) AS {agg}_donor"
                )
                for agg in ("min", "max")
            ),
        )
    )
    running_window = Window.partitionBy("sku").orderBy("data_emissao")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    donor = F.coalesce(
        F.last("max_donor", True).over(running_window),
        F.first("min_donor", True).over(full_window),
    )
    donors = (
        daily_costs.withColumn("donor", donor)
        .filter("in_need")
        .select("sku", "data_emissao", "donor")
    )
    missing_cost_lines = only(fact, IS_COUNTED, f"NOT {_HAS_COST}")
    return lookup_join(missing_cost_lines, donors, ["sku", "data_emissao"]).select(
        "id_item",
        F.expr("donor.id AS donor_id_item"),
        F.expr("donor.cost AS filled_cost"),
        money("qtd_venda * (preco_unit - donor.cost)").alias("gross_profit"),
    )


def find_price_outliers(
    fact: DataFrame, factor: int = 4, min_lines: int = 5
) -> DataFrame:
    """Return sales priced above ``median * factor`` or below ``median / factor``.

    The exact median is computed per product. Products with fewer than ``min_lines`` sales or a
    non-positive median are skipped.
    """
    sales = only(fact, IS_SALE, HAS_PRODUCT, HAS_PRICE).selectExpr(
        "id_item", "sku", "preco_unit AS price"
    )
    direction = f"""
        CASE WHEN price > {factor} * median_price THEN 'high'
             WHEN {factor} * price < median_price THEN 'low' END"""
    medians = exact_quantiles(sales, "price", "sku", {"median_price": Fraction(1, 2)})
    valid_medians = medians.filter(f"count >= {min_lines} AND median_price > 0").drop(
        "count"
    )
    return (
        lookup_join(sales, valid_medians, "sku", "inner")
        .withColumn("direction", F.expr(direction))
        .filter("direction IS NOT NULL")
    )
