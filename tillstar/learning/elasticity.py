"""Estimate the price elasticity of demand from markdowns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.numeric import ratio
from tillstar.model.dimensions import with_category
from tillstar.model.fact import HAS_PRODUCT, IS_DATED, IS_SALE, only

# Minimum price variation, as a sum of squares, needed to estimate a slope.
MIN_PRICE_VARIATION = 1e-6


def price_elasticity(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the slope of log(units) on log(selling price / list price) for each category.

    Each observation is a product-month. Product fixed effects restrict the estimate to variation
    within a product, so it is not biased by cheaper products selling more.
    """
    has_valid_prices = (
        "preco_unit > 0 AND preco_bruto > 0 AND informado_preco_bruto = 'S'"
    )
    product_stats = (
        only(fact, IS_SALE, IS_DATED, HAS_PRODUCT, has_valid_prices)
        .groupBy("sku", month_start("data_emissao"))
        .agg(
            F.ln(F.sum("qtd_venda")).alias("y"),
            F.ln(ratio("sum(vlr_venda)", "sum(vlr_venda_bruta)")).alias("x"),
        )
        .groupBy("sku")
        .agg(
            F.count("*").alias("months"),
            F.regr_sxy("y", "x").alias("sxy"),
            F.regr_sxx("y", "x").alias("sxx"),
        )
    )
    slope = f"if(sum(sxx) < {MIN_PRICE_VARIATION}, NULL, sum(sxy) / sum(sxx))"
    return (
        with_category(product_stats, products)
        .groupBy("categoria")
        .agg(
            F.count("*").alias("products"),
            F.sum("months").alias("observations"),
            F.expr(slope).alias("elasticity"),
        )
    )
