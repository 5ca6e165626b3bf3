"""Return and exchange reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numeric import money, ratio, total
from tillstar.model.dimensions import with_category
from tillstar.model.fact import (
    HAS_CUSTOMER,
    HAS_ORDER,
    HAS_PRODUCT,
    IS_COUNTED,
    IS_DATED,
    IS_RETURN,
    IS_SALE,
    only,
)
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialize
from tillstar.operators.running import with_running_columns


def product_return_rates(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the return rate (units returned / units sold) for each product and its category."""
    units = (
        only(fact, IS_COUNTED, HAS_PRODUCT)
        .groupBy("sku")
        .agg(
            total("quantidade", IS_SALE).alias("sold_units"),
            total("qtd_devolucao").alias("returned_units"),
        )
    )
    per_product = materialize(with_category(units, products))
    per_category = per_product.groupBy("categoria").agg(
        ratio("sum(returned_units)", "sum(sold_units)").alias("category_return_rate")
    )
    return lookup_join(per_product, per_category, "categoria").select(
        "sku",
        "categoria",
        "sold_units",
        "returned_units",
        ratio("returned_units", "sold_units").alias("return_rate"),
        "category_return_rate",
    )


def match_returns_to_sales(fact: DataFrame) -> DataFrame:
    """Match each return to the customer's latest sale of that product at or before the return.

    This as-of join orders sales and returns on one timeline per customer and product, then
    forward-fills the latest sale to avoid comparing each return with every earlier sale.
    """
    is_matchable_sale = f"{IS_SALE} AND {HAS_CUSTOMER} AND {HAS_PRODUCT}"
    timeline = only(fact, f"{IS_RETURN} OR {is_matchable_sale}").selectExpr(
        "codigo_cliente",
        "sku",
        "data_hora_emissao AS moment",
        f"{IS_RETURN} AS is_return",
        "id_item",
        "preco_unit",
    )
    sale_struct = (
        "if(is_return OR moment IS NULL, NULL, struct(id_item, moment, preco_unit))"
    )
    matched = with_running_columns(
        timeline,
        ["moment", "is_return", "id_item"],
        partition_by=["codigo_cliente", "sku"],
        previous={"sale": sale_struct},
    )
    return matched.filter("is_return").select(
        "id_item",
        F.expr("sale.id_item AS sale_id_item"),
        F.datediff("moment", "sale.moment").alias("days_to_return"),
        money("preco_unit - sale.preco_unit").alias("refund_excess"),
    )


def exchange_orders(fact: DataFrame) -> DataFrame:
    """Report original, later and returned amounts for orders with sales on multiple days."""
    lines = only(fact, IS_COUNTED, IS_DATED, HAS_ORDER)
    exchanges = (
        only(lines, IS_SALE)
        .groupBy("pedido")
        .agg(
            F.min("data_emissao").alias("first_day"),
            F.max("data_emissao").alias("last_day"),
        )
        .filter("first_day < last_day")
    )
    is_original_sale = f"{IS_SALE} AND data_emissao = first_day"
    is_later_sale = f"{IS_SALE} AND data_emissao > first_day"
    amounts = {
        "original_revenue": total("vlr_venda", is_original_sale),
        "later_revenue": total("vlr_venda", is_later_sale),
        "returned_value": total("vlr_devolucao"),
    }
    return (
        lookup_join(lines, exchanges, "pedido", "inner")
        .groupBy("pedido", "first_day", "last_day", "sku")
        .agg(
            *(amount.alias(name) for name, amount in amounts.items()),
            F.expr(
                f"bool_or({is_later_sale}) AND NOT bool_or({is_original_sale}) AS is_new"
            ),
        )
        .groupBy("pedido", "first_day", "last_day")
        .agg(
            *(total(name).alias(name) for name in amounts),
            F.expr(f"count_if(is_new AND {HAS_PRODUCT}) AS new_products"),
        )
    )
