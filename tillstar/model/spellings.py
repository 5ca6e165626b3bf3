"""Normalize keys that differ only in case, accents or Unicode composition.

The model compares strings exactly. Relational databases often use an insensitive collation, so
teams migrating from one can normalize the staging table's keys first to get the same grouping.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.text import INSENSITIVE_COLLATION, customer_code, store_key
from tillstar.model.customers import customer_profile
from tillstar.model.fact import fact_sales
from tillstar.model.tables import ModelRules
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialize
from tillstar.schema import ANONYMOUS

TEXT_KEYS = ("cd_order", "cd_customer", "ds_store", "ds_province", "cd_sku")


def dim_store_folded(
    staging: DataFrame, collation: str = INSENSITIVE_COLLATION
) -> DataFrame:
    """Build the store dimension, merging spelling variants into the first one loaded."""
    return (
        staging.filter("ds_store IS NOT NULL")
        .groupBy("ds_store", "ds_province")
        .agg(F.min("id_item").alias("id_item"), F.count("*").alias("lines"))
        .groupBy(F.collate("ds_store", collation), F.collate("ds_province", collation))
        .agg(
            F.expr("min(struct(id_item, ds_store, ds_province)) AS first"),
            F.sum("lines").alias("lines"),
            F.count("*").alias("spellings"),
        )
        .select(
            F.expr("first.id_item AS first_id_item"),
            F.expr("first.ds_store AS loja"),
            F.expr("first.ds_province AS provincia"),
            store_key("first.ds_store", "first.ds_province").alias("ident_loja"),
            "lines",
            "spellings",
        )
    )


def customer_profile_folded(
    staging: DataFrame,
    rules: ModelRules = ModelRules(),
    collation: str = INSENSITIVE_COLLATION,
) -> DataFrame:
    """Build the customer profile on normalized keys, with a leading ``first_id_item`` column.

    Customers and stores keep the spelling that was loaded first. Order codes are not in the output,
    so they are only compared and sorted using the collation.
    """
    fact = fact_sales(fold_keys(staging, ["cd_customer"], collation))
    first_ids = fact.groupBy("codigo_cliente").agg(
        F.min("id_item").alias("first_id_item")
    )
    fact = _normalize_spellings(fact, fact_sales(staging), "ident_loja", collation)
    fact = fact.withColumn("pedido", F.collate("pedido", collation))
    profile = customer_profile(fact, **vars(rules))
    return first_ids.join(profile, "codigo_cliente").select(
        "first_id_item", *profile.columns
    )


def fold_keys(
    staging: DataFrame,
    columns: Sequence[str] = TEXT_KEYS,
    collation: str = INSENSITIVE_COLLATION,
) -> DataFrame:
    """Normalize each key in the staging table to the spelling that was loaded first.

    Customer codes are first truncated at the dot, and every variant of the unknown customer is
    mapped to ``ANONYMOUS``.
    """
    if "cd_customer" in columns:
        code = customer_code("cd_customer")
        is_unknown = F.collate(code, collation) == ANONYMOUS
        staging = staging.withColumn(
            "cd_customer", F.when(is_unknown, ANONYMOUS).otherwise(code)
        )
    normalized = staging
    for column in columns:
        normalized = _normalize_spellings(normalized, staging, column, collation)
    return normalized


def _normalize_spellings(
    rows: DataFrame, reference: DataFrame, column: str, collation: str
) -> DataFrame:
    """Map ``column`` to its first spelling in ``reference``, joining only values that change."""
    variant_window = Window.partitionBy(F.collate(column, collation)).orderBy("id_item")
    spelling_lookup = materialize(
        reference.groupBy(column)
        .agg(F.min("id_item").alias("id_item"))
        .select(column, F.first(column).over(variant_window).alias("_spelling"))
        .filter(f"{column} <> _spelling")
    )
    joined = lookup_join(rows, spelling_lookup, column)
    return joined.withColumn(column, F.coalesce("_spelling", column)).drop("_spelling")
