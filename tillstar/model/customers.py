"""Customer analytics: value, purchase gaps, first and last activity, retention and discount usage.

Anonymous lines are grouped as one customer with totals, a label and discount metrics, but no history.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numeric import rounded_ratio
from tillstar.functions.sql import apply_sql, select_list, sql_text
from tillstar.functions.text import binary_flag, yes_no_flag
from tillstar.model.fact import HAS_CUSTOMER, IS_SALE, only
from tillstar.model.lifecycle import (
    ANCHOR_YEAR,
    lifecycle_columns,
    revenue_input_exprs,
    revenue_totals,
)
from tillstar.model.orders import (
    LINE_SORT_KEY,
    customer_days_sql,
    customer_orders_sql,
    daily_purchase_gaps,
)
from tillstar.operators.skew import split_by_load

# Days after the first activity within which a repeat sale counts as retention.
RETENTION_HORIZONS = (30, 60, 90, 120, 150, 180, 365)
# Minimum percentage of discounted orders for a customer to be discount-driven.
DISCOUNT_THRESHOLD = 33.33

_FIRST_LAST_COLUMNS = {
    "ident_loja_primeira_compra": "first_line.ident_loja",
    "ident_loja_ultima_compra": "last_line.ident_loja",
    "data_primeira_compra": "first_line.data_emissao",
    "data_ultima_compra": "last_line.data_emissao",
}
_GAP_AGGREGATES = (
    "nvl(sum(opening_gap), 0) AS gap_days",
    "count(opening_gap) + sum(zero_gaps) AS gaps",
)


def customer_totals(fact: DataFrame, anchor_year: int = ANCHOR_YEAR) -> DataFrame:
    """Compute each customer's lifetime and yearly revenue, returned value and count of all orders.

    Orders are counted separately from the amounts, which would otherwise be shuffled once per order.
    """
    by_customer = fact.groupBy("codigo_cliente")
    totals = by_customer.agg(
        F.lit(1).alias("nro_clientes"), *revenue_totals(anchor_year)
    )
    order_counts = by_customer.agg(
        F.count_distinct("pedido").alias("nro_pedidos_cliente")
    )
    return totals.join(order_counts, "codigo_cliente", "left")


def customer_purchase_gap(fact: DataFrame) -> DataFrame:
    """Compute the mean days between purchases per purchasing customer; null if there is no gap."""
    gap_totals = (
        daily_purchase_gaps(fact)
        .groupBy("codigo_cliente")
        .agg(*map(F.expr, _GAP_AGGREGATES))
    )
    return gap_totals.selectExpr("codigo_cliente", _mean_gap_sql())


def aggregate_customer_activity(fact: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute first and last store and date, ``days_to_repeat`` and ``aggregates`` per known customer.

    Every line counts as activity, including returns. Null dates sort first, so an undated line
    makes the first day null. ``days_to_repeat`` runs from ``first_day`` to the next day with a sale.

    Rows are partially aggregated before the single shuffle. The collected set of sale days is
    bounded by the number of calendar days.
    """
    next_sale = "array_min(filter(sale_days, day -> day > first_day))"
    history_exprs = _FIRST_LAST_COLUMNS | {
        "days_to_repeat": f"datediff({next_sale}, first_day)"
    }
    return (
        only(fact, HAS_CUSTOMER)
        .groupBy("codigo_cliente")
        .agg(
            F.expr(f"min({LINE_SORT_KEY}) AS first_line"),
            F.expr(f"max({LINE_SORT_KEY}) AS last_line"),
            F.expr(
                "if(bool_or(data_emissao IS NULL), NULL, min(data_emissao)) AS first_day"
            ),
            F.expr(f"collect_set(if({IS_SALE}, data_emissao, NULL)) AS sale_days"),
            *aggregates,
        )
        .withColumns({name: F.expr(expr) for name, expr in history_exprs.items()})
        .drop("first_line", "last_line", "sale_days")
    )


def customer_first_last(fact: DataFrame) -> DataFrame:
    """Return the store and date of each known customer's first and last activity."""
    return aggregate_customer_activity(fact).select(
        "codigo_cliente", *_FIRST_LAST_COLUMNS
    )


def customer_retention(
    fact: DataFrame, horizons: Sequence[int] = RETENTION_HORIZONS
) -> DataFrame:
    """Flag whether each known customer bought again within each horizon of their first activity."""
    columns = _retention_columns(horizons)
    return (
        aggregate_customer_activity(fact)
        .withColumns(columns)
        .select("codigo_cliente", *columns)
    )


def customer_discount(
    fact: DataFrame, threshold: float = DISCOUNT_THRESHOLD
) -> DataFrame:
    """Compute each customer's share of discounted orders and flag discount-driven customers.

    The metrics are null if all of a customer's orders are attributed to others. The share is
    rounded to a whole percent before it is compared, so one order in three falls short of 33.33.
    """
    return apply_sql(fact, customer_orders_sql).selectExpr(
        "codigo_cliente", *_discount_usage_columns(threshold)
    )


def customer_profile(
    fact: DataFrame,
    anchor_year: int = ANCHOR_YEAR,
    horizons: Sequence[int] = RETENTION_HORIZONS,
    discount_threshold: float = DISCOUNT_THRESHOLD,
    *,
    busy: Sequence[str] | None = None,
    order_lines: DataFrame | None = None,
) -> DataFrame:
    """Build the full customer profile, with one row per customer.

    Lines are aggregated in three shuffles, since any customer may be a hot key. If ``busy`` lists
    the hot keys, the remaining lines are shuffled only once, with the same result. If ``fact``
    covers a subset of customers, ``order_lines`` must contain every line of their orders, including
    lines that belong to other customers.
    """
    splits = [fact]
    if busy is not None:
        hot_lines, regular_lines = split_by_load(fact, "codigo_cliente", busy)
        splits = [hot_lines, regular_lines.repartition("codigo_cliente")]
    profile_sql = _join_profile_sql(
        "{histories}", "{orders}", anchor_year, horizons, discount_threshold
    )
    orders = apply_sql(
        fact if order_lines is None else order_lines, customer_orders_sql
    )
    histories = (
        apply_sql(split, _customer_history_sql, anchor_year) for split in splits
    )
    profiles = (
        fact.sparkSession.sql(profile_sql, histories=df, orders=orders)
        for df in histories
    )
    return reduce(DataFrame.union, profiles)


def customer_profile_sql(
    fact: str, anchor_year: int, horizons: Sequence[int], discount_threshold: float
) -> str:
    """Build the ``customer_profile`` SQL, which scans the fact table twice: by day and by order.

    Both sides are aggregated to one row per customer and are already partitioned by customer, so
    the join needs no shuffle and has no skew.
    """
    histories = f"({_customer_history_sql(fact, anchor_year)})"
    orders = f"({customer_orders_sql(fact)})"
    return _join_profile_sql(
        histories, orders, anchor_year, horizons, discount_threshold
    )


def _join_profile_sql(
    histories: str,
    orders: str,
    anchor_year: int,
    horizons: Sequence[int],
    threshold: float,
) -> str:
    first_last_exprs = [
        f"if({HAS_CUSTOMER}, {expr}, NULL) AS {name}"
        for name, expr in _FIRST_LAST_COLUMNS.items()
    ]
    return f"""
        SELECT codigo_cliente, 1 AS nro_clientes, {", ".join(revenue_input_exprs(anchor_year))},
            nro_pedidos_cliente, {select_list(lifecycle_columns(anchor_year))}, {_mean_gap_sql()},
            {", ".join(first_last_exprs)}, {select_list(_retention_columns(horizons))},
            {", ".join(_discount_usage_columns(threshold))}
        FROM {histories} LEFT JOIN {orders} USING (codigo_cliente)"""


def _customer_history_sql(fact: str, anchor_year: int) -> str:
    next_sale = "min(if(has_purchase AND data_emissao > first_day, data_emissao, NULL))"
    return f"""
        SELECT codigo_cliente, {", ".join(map(sql_text, revenue_totals(anchor_year)))},
            min(first_line) AS first_line, max(last_line) AS last_line, {", ".join(_GAP_AGGREGATES)},
            datediff({next_sale}, min(first_day)) AS days_to_repeat
        FROM ({customer_days_sql(fact)})
        GROUP BY codigo_cliente"""


def _mean_gap_sql() -> str:
    mean = sql_text(rounded_ratio("gap_days", "gaps", places=2))
    return f"CAST({mean} AS decimal(18,2)) AS dias_entre_compras"


def _discount_usage_columns(threshold: float) -> list[str]:
    discounted_pct = rounded_ratio(
        "100 * nro_pedidos_com_desconto", "nro_pedidos_cliente", places=0
    )
    is_discount_driven = f"part_desconto >= {threshold}"
    return [
        "nro_pedidos_com_desconto",
        "nro_pedidos_sem_desconto",
        f"int({sql_text(discounted_pct)}) AS part_desconto",
        f"if(part_desconto IS NULL, NULL, {sql_text(yes_no_flag(is_discount_driven))}) AS cliente_desconto",
        f"int({is_discount_driven}) AS nro_clientes_desconto",
    ]


def _retention_columns(horizons: Sequence[int]) -> dict[str, Column]:
    conditions = {days: f"days_to_repeat <= {days}" for days in horizons}
    flags = {
        f"retido_{days}_dias": yes_no_flag(cond) for days, cond in conditions.items()
    }
    counters = {
        f"nro_retido_{days}_dias": binary_flag(cond)
        for days, cond in conditions.items()
    }
    return flags | counters
