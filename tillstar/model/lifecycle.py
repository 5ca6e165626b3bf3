"""Lifecycle segmentation: classify customers as new, recurring, reactivated, lost or refunded."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numeric import total
from tillstar.functions.text import binary_flag, yes_no_flag
from tillstar.model.fact import HAS_CUSTOMER, IS_DATED, only
from tillstar.schema import RETURN, REVIEW

ANCHOR_YEAR = 2024
LIFETIME_AMOUNTS = ("vlr_venda", "vlr_venda_bruta", "vlr_devolucao")


class Segment(NamedTuple):
    """A segment's label, output flag and counter columns, and SQL predicate template."""

    label: str
    flag: str
    counter: str
    test: str


# In order of precedence. ``now``, ``last`` and ``before`` indicate a purchase in the anchor year,
# one year earlier and two years earlier. Only the refunded segment can overlap another.
SEGMENTS = (
    Segment(
        "Novo",
        "cliente_novo",
        "nro_clientes_novos",
        "{now} AND NOT ({last} OR {before})",
    ),
    Segment(
        "Recorrente",
        "cliente_recorrente",
        "nro_clientes_recorrentes",
        "{now} AND {last}",
    ),
    Segment(
        "Reativado",
        "cliente_reativado",
        "nro_clientes_reativados",
        "{now} AND NOT {last} AND {before}",
    ),
    Segment(
        "Perdido",
        "cliente_perdido",
        "nro_clientes_perdidos",
        "NOT {now} AND ({last} OR {before})",
    ),
    Segment(RETURN, "cliente_devolucao", "nro_clientes_devolucao", "{refunded}"),
)


def lifecycle_years(anchor_year: int) -> tuple[int, int, int]:
    """Return the three years that determine a lifecycle label, latest first."""
    return anchor_year, anchor_year - 1, anchor_year - 2


def revenue_totals(anchor_year: int) -> list[Column]:
    """Return fact aggregates for the lifetime amounts and the net revenue of each lifecycle year.

    A sum is null only if all its inputs are null; lines from other years add 0 to a year's revenue.
    """
    return [
        F.expr(f"sum({expr}) AS {name}")
        for name, expr in revenue_input_exprs(anchor_year).items()
    ]


def revenue_input_exprs(anchor_year: int) -> dict[str, str]:
    """Map each ``revenue_totals`` column name to the SQL expression it sums."""
    return {f"{amount}_total": amount for amount in LIFETIME_AMOUNTS} | {
        f"vlr_venda_{year}": f"if(year(data_emissao) = {year}, vlr_venda, 0)"
        for year in lifecycle_years(anchor_year)
    }


def lifecycle_label(
    anchor_year: int,
    net_col: str = "vlr_venda_total",
    returned_col: str = "vlr_devolucao_total",
) -> Column:
    """Label a ``revenue_totals`` row with its first matching segment, or else the review label."""
    conditions = _segment_conditions(anchor_year, net_col, returned_col)
    branches = " ".join(
        f"WHEN {cond} THEN '{segment.label}'" for segment, cond in conditions.items()
    )
    return F.expr(f"CASE {branches} ELSE '{REVIEW}' END")


def lifecycle_columns(anchor_year: int) -> dict[str, Column]:
    """Return all activity and segment output columns for a ``revenue_totals`` row."""
    is_active = _bought_in_year_sql(anchor_year)
    columns = {
        "ativo": yes_no_flag(is_active),
        "nro_clientes_ativos": binary_flag(is_active),
    }
    for year in lifecycle_years(anchor_year):
        columns[f"comprou_{year}"] = yes_no_flag(_bought_in_year_sql(year))
    conditions = _segment_conditions(
        anchor_year, "vlr_venda_total", "vlr_devolucao_total"
    )
    for segment, cond in conditions.items():
        columns[segment.flag] = yes_no_flag(cond)
        columns[segment.counter] = binary_flag(cond)
    return columns | {"qualificacao": lifecycle_label(anchor_year)}


def customer_lifecycle(fact: DataFrame, anchor_year: int = ANCHOR_YEAR) -> DataFrame:
    """Compute each customer's activity flags, segment flags and lifecycle label."""
    columns = lifecycle_columns(anchor_year)
    totals = fact.groupBy("codigo_cliente").agg(*revenue_totals(anchor_year))
    return totals.withColumns(columns).select("codigo_cliente", *columns)


def yearly_revenue(fact: DataFrame) -> DataFrame:
    """Sum net revenue and returned value per known customer and year, excluding undated lines."""
    return (
        only(fact, HAS_CUSTOMER, IS_DATED)
        .groupBy("codigo_cliente", F.year("data_emissao").alias("sales_year"))
        .agg(F.sum("vlr_venda").alias("net"), F.sum("vlr_devolucao").alias("returned"))
    )


def labels_as_of(yearly_totals: DataFrame, anchor_years: Iterable[int]) -> DataFrame:
    """Compute each customer's ``label_<year>`` from ``yearly_revenue`` as of each year's end.

    Labels are point-in-time: they ignore later years and are null before a customer's first year.
    """
    anchors = list(anchor_years)
    years = sorted({year for anchor in anchors for year in lifecycle_years(anchor)})
    totals = yearly_totals.groupBy("codigo_cliente").agg(
        F.min("sales_year").alias("first_year"),
        *(
            total("net", f"sales_year = {year}").alias(f"vlr_venda_{year}")
            for year in years
        ),
        *(
            total(amount, f"sales_year <= {anchor}").alias(f"{amount}_to_{anchor}")
            for anchor in anchors
            for amount in ("net", "returned")
        ),
    )
    labels = [
        F.when(
            F.expr(f"first_year <= {anchor}"),
            lifecycle_label(anchor, f"net_to_{anchor}", f"returned_to_{anchor}"),
        ).alias(f"label_{anchor}")
        for anchor in anchors
    ]
    return totals.select("codigo_cliente", *labels)


def _bought_in_year_sql(year: int) -> str:
    """Build a predicate for positive net revenue, so purchases returned that year do not count."""
    return f"coalesce(vlr_venda_{year} > 0, false)"


def _segment_conditions(
    anchor_year: int, net_col: str, returned_col: str
) -> dict[Segment, str]:
    this_year, last_year, two_years_ago = map(
        _bought_in_year_sql, lifecycle_years(anchor_year)
    )
    is_refunded = f"{net_col} = 0 AND {returned_col} > 0"
    return {
        segment: segment.test.format(
            now=this_year, last=last_year, before=two_years_ago, refunded=is_refunded
        )
        for segment in SEGMENTS
    }
