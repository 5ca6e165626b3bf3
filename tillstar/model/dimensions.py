"""The store, product and customer dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.sql import apply_sql, sql_text
from tillstar.functions.text import collated_max, store_key
from tillstar.model.lifecycle import ANCHOR_YEAR, lifecycle_label, revenue_totals
from tillstar.operators.joins import lookup_join
from tillstar.schema import NO_CATEGORY


def dim_store(staging: DataFrame) -> DataFrame:
    """Build the store dimension from distinct store and province pairs; the province may be null."""
    return apply_sql(staging, dim_store_sql)


def dim_store_sql(staging: str) -> str:
    """Build the ``dim_store`` SQL for the given staging table."""
    return f"""
        SELECT 1 AS nro_lojas, *, {sql_text(store_key("loja", "provincia"))} AS ident_loja
        FROM (SELECT DISTINCT ds_store AS loja, ds_province AS provincia FROM {staging})
        WHERE loja IS NOT NULL"""


def known_categories(lines: DataFrame) -> DataFrame:
    """Return each product's alphabetically last category, or null if it has none."""
    return apply_sql(lines, _known_categories_sql)


def _known_categories_sql(lines: str) -> str:
    """Build the ``known_categories`` SQL for the given table.

    Product and category pairs are deduplicated first, so the expensive collation runs on few rows.
    The pairs are counted because the optimizer would remove a plain ``DISTINCT`` as redundant.
    """
    return f"""
        SELECT cd_sku AS sku, {sql_text(collated_max("ds_category"))} AS known_category
        FROM (SELECT cd_sku, ds_category, count(*) AS lines FROM {lines} GROUP BY ALL)
        WHERE cd_sku IS NOT NULL AND lines > 0
        GROUP BY cd_sku"""


def dim_product(staging: DataFrame) -> DataFrame:
    """Build the product dimension, resolving conflicting or missing categories to one per SKU."""
    return apply_sql(staging, dim_product_sql)


def dim_product_sql(staging: str) -> str:
    """Build the ``dim_product`` SQL for the given staging table."""
    return f"""
        SELECT sku, coalesce(known_category, '{NO_CATEGORY}') AS categoria, 1 AS nro_produtos
        FROM ({_known_categories_sql(staging)})"""


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``categoria`` from the product dimension; unmatched rows get the default category."""
    joined = lookup_join(df, products.select("sku", "categoria"), "sku")
    return joined.withColumn("categoria", F.coalesce("categoria", F.lit(NO_CATEGORY)))


def dim_customer(fact: DataFrame, anchor_year: int = ANCHOR_YEAR) -> DataFrame:
    """Build the customer dimension: one row per identified customer, with their lifecycle label.

    Anonymous lines have no row here, so reports must left join the fact table to this dimension.
    """
    return apply_sql(fact, dim_customer_sql, anchor_year)


def dim_customer_sql(fact: str, anchor_year: int) -> str:
    """Build the ``dim_customer`` SQL for the given fact table."""
    return f"""
        SELECT codigo_cliente, {sql_text(lifecycle_label(anchor_year))} AS qualificacao,
            1 AS nro_clientes
        FROM (
            SELECT codigo_cliente, bool_or(informado_cliente = 'S') AS given,
                {", ".join(map(sql_text, revenue_totals(anchor_year)))}
            FROM {fact} GROUP BY codigo_cliente
        )
        WHERE given"""
