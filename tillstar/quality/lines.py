"""Checks for incomplete, unclassifiable or duplicate lines, and for key conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.numeric import money
from tillstar.functions.text import customer_code
from tillstar.model.fact import IS_COUNTED, only, with_fact_columns
from tillstar.operators.sizing import KEY_PARTS, repartition_by_row_count
from tillstar.schema import LINE_COLUMNS

_MISSING_VALUE_CHECKS = {
    "no_customer": "informado_cliente = 'N'",
    "no_province": "ds_province IS NULL",
    "no_product": "informado_produto = 'N'",
    "no_price": "preco_unit IS NULL",
    "no_list_price": "informado_preco_bruto = 'N'",
    "no_cost": "informado_preco_custo = 'N'",
    "to_review": f"NOT {IS_COUNTED}",
}

# The star schema assumes that each of these keys maps to a single value.
_FUNCTIONAL_DEPENDENCIES = {
    "sku_category": ("cd_sku", "ds_category"),
    "store_province": ("ds_store", "ds_province"),
    "order_customer": ("cd_order", "customer"),
    "order_store": ("cd_order", "ds_store"),
}


def completeness_report(staging: DataFrame) -> DataFrame:
    """Count the lines missing each kind of value, by month and store. All lines are included."""
    return (
        with_fact_columns(staging)
        .groupBy(month_start("data_emissao").alias("sales_month"), "loja")
        .agg(
            F.count("*").alias("lines"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _MISSING_VALUE_CHECKS.items()
            ),
        )
    )


def review_lines(staging: DataFrame) -> DataFrame:
    """List lines that are neither sale nor return, with the reason and value omitted from revenue."""
    reason = """
        CASE WHEN quantidade IS NULL THEN 'missing_count'
             WHEN qt_ordered_units < 0 OR qt_returned_units > 0 THEN 'wrong_sign'
             WHEN quantidade = 0 THEN 'no_units'
             ELSE 'sale_and_return' END"""
    return only(with_fact_columns(staging), f"NOT {IS_COUNTED}").selectExpr(
        "id_item", "pedido", "loja", f"{reason} AS reason", "quantidade", "valor"
    )


def duplicate_lines(staging: DataFrame) -> DataFrame:
    """Find groups of lines that differ only by ID, with the excess revenue from the duplicates."""
    duplicates = (
        staging.groupBy(*LINE_COLUMNS)
        .agg(
            F.min("id_item").alias("first_id_item"),
            F.max("id_item").alias("last_id_item"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    excess_revenue = money("(copies - 1) * vlr_venda").alias("excess_revenue")
    return with_fact_columns(duplicates).select(
        "first_id_item", "last_id_item", "copies", "pedido", excess_revenue
    )


def key_conflicts(staging: DataFrame) -> DataFrame:
    """Find keys that map to multiple values, and each key's most frequent value, in one scan.

    Picking a string value requires a sort, which runs separately from counting in bounded tasks.
    A key can have any number of values, so they are first pre-aggregated in salt buckets.
    """
    stack_args = (
        f"{rule}, {key}, {value}"
        for rule, (key, value) in enumerate(_FUNCTIONAL_DEPENDENCIES.values())
    )
    value_counts = (
        staging.withColumn("customer", customer_code("cd_customer"))
        .selectExpr(
            f"stack({len(_FUNCTIONAL_DEPENDENCIES)}, {', '.join(stack_args)}) AS (rule, key_value, value)"
        )
        .dropna()
        .groupBy("rule", "key_value", "value")
        .agg(F.count("*").alias("lines"))
        .selectExpr("*", "1L AS distinct_values", "lines AS top_lines")
        .withColumn("part", F.expr(f"pmod(hash(value), {KEY_PARTS})"))
    )
    row_count = staging.count()
    for group_keys in (["rule", "key_value", "part"], ["rule", "key_value"]):
        grouped = repartition_by_row_count(
            value_counts, row_count, *group_keys
        ).groupBy(*group_keys)
        value_counts = grouped.agg(
            F.sum("distinct_values").alias("distinct_values"),
            F.sum("lines").alias("lines"),
            F.expr("min(struct(-top_lines, value)).value AS value"),
            F.max("top_lines").alias("top_lines"),
        )
    return value_counts.filter("distinct_values > 1").select(
        F.lit(list(_FUNCTIONAL_DEPENDENCIES))[F.col("rule")].alias("rule_name"),
        "key_value",
        "distinct_values",
        "lines",
        F.col("value").alias("top_value"),
        "top_lines",
    )
