"""Approximate order value quantiles and most frequently sold products."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numeric import money
from tillstar.model.fact import (
    HAS_ORDER,
    HAS_PRICE,
    HAS_PRODUCT,
    HAS_STORE,
    IS_DATED,
    IS_SALE,
    only,
)
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialize
from tillstar.schema import MONEY

TICKET_SHARES = {f"p{percent}": Fraction(percent, 100) for percent in (50, 90, 99)}
# A quantile's rank error is at most the ticket count divided by this value.
QUANTILE_ACCURACY = 2000


def ticket_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate order value percentiles per store; a null store marks the chain-wide row.

    The sketch stores doubles, which lose precision on large amounts. A second pass finds the
    tickets that round to each estimate and selects among them using their exact offsets.
    """
    tickets = materialize(
        only(fact, IS_SALE, HAS_ORDER, HAS_STORE, HAS_PRICE)
        .groupBy("ident_loja", "pedido")
        .agg(F.sum("vlr_venda").alias("ticket"))
        .drop("pedido")
    ).selectExpr("explode(array(ident_loja, NULL)) AS ident_loja", "ticket")
    probabilities = [float(p) for p in TICKET_SHARES.values()]
    estimates = tickets.groupBy("ident_loja").agg(
        F.percentile_approx(
            F.expr("double(ticket)"), probabilities, QUANTILE_ACCURACY
        ).alias("found")
    )
    estimates = estimates.withColumn("near", F.expr(f"CAST(found AS array<{MONEY}>)"))

    def refine_quantile(index: int) -> Column:
        matching_sql = f"if(double(ticket) = found[{index}], ticket, NULL)"
        percentile_args = f"double(ticket - near[{index}]), {probabilities[index]}, {QUANTILE_ACCURACY}"
        refined_sql = f"max(near[{index}]) + CAST(percentile_approx({percentile_args}) AS {MONEY})"
        return money(
            f"least(max({matching_sql}), greatest(min({matching_sql}), {refined_sql}))"
        )

    names = list(TICKET_SHARES)
    return (
        lookup_join(tickets, estimates, "ident_loja", "inner")
        .groupBy("ident_loja")
        .agg(
            F.count("*").alias("tickets"),
            F.array(*map(refine_quantile, range(len(names)))).alias("at"),
        )
        .select(
            "ident_loja", "tickets", *(F.sort_array("at")[i] for i in range(len(names)))
        )
        .toDF("ident_loja", "tickets", *names)
    )


def best_sellers(fact: DataFrame, min_share: Fraction = Fraction(2, 1000)) -> DataFrame:
    """Find products that account for at least ``min_share`` of each year's sale lines.

    Runs in one pass with bounded memory. There are no false negatives, and no product below half
    that share is returned. A frequent-items sketch with n counters has an error below 3/n of the
    line count, here under a quarter of ``min_share``, so the threshold is midway between the bounds.
    """
    max_items_tracked = math.ceil(16 / min_share)
    threshold = min_share * 3 / 4
    return (
        only(fact, IS_SALE, IS_DATED, HAS_PRODUCT)
        .groupBy(F.year("data_emissao").alias("sales_year"))
        .agg(
            F.expr(
                f"approx_top_k(sku, {math.ceil(2 / min_share)}, {max_items_tracked}) AS leaders"
            ),
            F.count("*").alias("year_lines"),
        )
        .selectExpr(
            "sales_year", "inline(leaders) AS (sku, estimated_lines)", "year_lines"
        )
        .filter(
            f"{threshold.denominator} * estimated_lines >= {threshold.numerator} * year_lines"
        )
    )
