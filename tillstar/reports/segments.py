"""Customer segment reports: size, value, transitions and category mix."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.numeric import ratio, total
from tillstar.model.dimensions import with_category
from tillstar.model.fact import HAS_CUSTOMER, IS_COUNTED, IS_SALE, only
from tillstar.model.lifecycle import (
    ANCHOR_YEAR,
    labels_as_of,
    lifecycle_label,
    revenue_totals,
    yearly_revenue,
)
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialize_with_metrics
from tillstar.operators.quantiles import exact_quantiles

RFM_SCORES = 5


def lifecycle_segment_summary(
    fact: DataFrame, anchor_year: int = ANCHOR_YEAR
) -> DataFrame:
    """Aggregate customer counts and net revenue by lifecycle label.

    All anonymous lines count as a single customer.
    """
    return (
        fact.groupBy("codigo_cliente")
        .agg(*revenue_totals(anchor_year))
        .groupBy(lifecycle_label(anchor_year).alias("qualificacao"))
        .agg(
            F.count("*").alias("customers"),
            total(f"vlr_venda_{anchor_year}").alias(f"revenue_{anchor_year}"),
            total("vlr_venda_total").alias("revenue_total"),
        )
    )


def lifecycle_transitions(
    fact: DataFrame, anchor_years: Sequence[int] = (2023, 2024, 2025)
) -> DataFrame:
    """Count known customers by previous and current lifecycle label for each anchor year."""
    label_years = sorted({*anchor_years, *(year - 1 for year in anchor_years)})
    stack_args = ", ".join(
        f"{year}, label_{year - 1}, label_{year}" for year in anchor_years
    )
    return (
        labels_as_of(yearly_revenue(fact), label_years)
        .selectExpr(f"stack({len(anchor_years)}, {stack_args})")
        .toDF("anchor_year", "label_before", "label_after")
        .filter("label_after IS NOT NULL")
        .groupBy("anchor_year", "label_before", "label_after")
        .agg(F.count("*").alias("customers"))
    )


def discount_customer_comparison(profile: DataFrame) -> DataFrame:
    """Compare discount-driven and other known customers within each lifecycle segment."""
    return (
        only(profile, HAS_CUSTOMER)
        .groupBy("qualificacao", "cliente_desconto")
        .agg(
            F.count("*").alias("customers"),
            total("nro_pedidos_cliente").alias("orders"),
            total("vlr_venda_total").alias("revenue"),
            total("vlr_venda_bruta_total").alias("list_revenue"),
            total("vlr_devolucao_total").alias("returned_value"),
        )
        .withColumn("revenue_per_customer", ratio("revenue", "customers"))
    )


def segment_category_mix(
    fact: DataFrame, customers: DataFrame, products: DataFrame, year: int = ANCHOR_YEAR
) -> DataFrame:
    """Aggregate one year's line counts and revenue by lifecycle label, category and store.

    Anonymous lines have a null label.
    """
    lines = only(fact, IS_COUNTED, f"year(data_emissao) = {year}")
    labels = only(customers, HAS_CUSTOMER).select("codigo_cliente", "qualificacao")
    return (
        lookup_join(with_category(lines, products), labels, "codigo_cliente")
        .groupBy("qualificacao", "categoria", "loja")
        .agg(F.count("*").alias("lines"), total("vlr_venda").alias("revenue"))
    )


def customer_rfm(fact: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary scores (1-5) for each customer with a dated sale.

    A score increases by one for every 20% of customers that rank strictly lower, so ties get the
    same score. Only the twelve score thresholds are collected to the driver.
    """
    sale_day = f"if({IS_SALE}, data_emissao, NULL)"
    buyers, metrics = materialize_with_metrics(
        only(fact, HAS_CUSTOMER)
        .groupBy("codigo_cliente")
        .agg(
            F.expr(f"unix_date(max({sale_day})) AS last_sale"),
            F.expr(f"count(DISTINCT {sale_day}) AS frequency"),
            total("vlr_venda").alias("monetary"),
        )
        .filter("frequency > 0"),
        latest_sale="coalesce(max(last_sale), 0)",
    )
    measures = {"r_score": "last_sale", "f_score": "frequency", "m_score": "monetary"}
    thresholds = _compute_score_thresholds(buyers, list(measures.values()))
    return buyers.selectExpr(
        "codigo_cliente",
        f"{metrics['latest_sale']} - last_sale AS recency_days",
        "frequency",
        "monetary",
        *(
            " + ".join(
                [
                    "1",
                    *(
                        f"int({measure} > {threshold}BD)"
                        for threshold in thresholds[measure]
                    ),
                ]
            )
            + f" AS {score}"
            for score, measure in measures.items()
        ),
    )


def _compute_score_thresholds(
    buyers: DataFrame, measures: list[str]
) -> dict[str, list]:
    """Return each measure's exact quintiles, which a value must exceed to get a higher score."""
    values = buyers.unpivot([], measures, "measure", "value")
    probabilities = {f"step_{i}": Fraction(i, RFM_SCORES) for i in range(1, RFM_SCORES)}
    quantiles = exact_quantiles(values, "value", "measure", probabilities).select(
        "measure", F.array(*probabilities)
    )
    return {measure: [] for measure in measures} | dict(quantiles.collect())


def store_migration(customer_first_last: DataFrame) -> DataFrame:
    """Count customers by first and last store, using the ``customer_first_last`` output."""
    transitions = customer_first_last.groupBy(
        F.expr("ident_loja_primeira_compra AS first_store"),
        F.expr("ident_loja_ultima_compra AS last_store"),
    ).agg(F.count("*").alias("customers"))
    return (
        transitions.withColumn(
            "started", F.sum("customers").over(Window.partitionBy("first_store"))
        )
        .withColumn("share", ratio("customers", "started"))
        .drop("started")
    )
