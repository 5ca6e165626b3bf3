"""Chain-wide sales reports and the audit journal."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_start
from tillstar.functions.numeric import growth, ratio, total
from tillstar.model.dimensions import with_category
from tillstar.model.fact import (
    HAS_CUSTOMER,
    IS_COUNTED,
    IS_DATED,
    IS_SALE,
    only,
    with_fact_columns,
)
from tillstar.operators.running import with_running_columns
from tillstar.operators.sizing import KEY_PARTS, repartition_by_row_count
from tillstar.sources.tables import StoredTable

# Cube dimension -> bit set in the ``rolled_up`` grouping ID when that dimension is rolled up.
_CUBE_BITS = {"sales_year": 4, "provincia": 2, "categoria": 1}
_CUBE_SUMS = {
    "lines": "1",
    "units": "qtd_venda",
    "revenue": "vlr_venda",
    "gross_profit": "lucro_bruto",
}


def monthly_sales_kpis(fact: DataFrame) -> DataFrame:
    """Compute monthly orders, buyers, revenue, returns and profit, plus YTD and YoY revenue."""
    lines = only(fact, IS_COUNTED, IS_DATED).withColumn(
        "sales_month", month_start("data_emissao")
    )
    # Aggregate separately from the distinct counts to avoid shuffling partial sums for every order.
    amounts = lines.groupBy("sales_month").agg(
        total("qtd_venda").alias("units"),
        total("vlr_venda").alias("revenue"),
        total("vlr_devolucao").alias("returned_value"),
        total("lucro_bruto").alias("gross_profit"),
    )
    counts = (
        only(lines, IS_SALE)
        .groupBy("sales_month")
        .agg(
            F.count_distinct("pedido").alias("orders"),
            F.expr(
                f"count(DISTINCT if({HAS_CUSTOMER}, codigo_cliente, NULL)) AS customers"
            ),
        )
    )
    ytd_window = Window.partitionBy(F.year("sales_month")).orderBy("sales_month")
    yoy_window = Window.partitionBy(F.month("sales_month")).orderBy(
        F.year("sales_month")
    )
    return (
        counts.join(amounts, "sales_month", "right")
        .fillna(0, ["orders", "customers"])
        .withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))
        .withColumn(
            "revenue_prior_year", F.sum("revenue").over(yoy_window.rangeBetween(-1, -1))
        )
        .withColumn("growth", growth("revenue", "revenue_prior_year"))
    )


def revenue_waterfall(fact: DataFrame) -> DataFrame:
    """Build the monthly waterfall from sales at list price to gross profit.

    Net revenue is list value - discounts + surcharges - returns, and is also split into discounted
    and undiscounted revenue. Lines without a price are excluded so the components reconcile
    exactly. Undated lines are grouped under a null month.
    """
    return (
        only(fact, "vlr_venda IS NOT NULL")
        .groupBy(month_start("data_emissao").alias("sales_month"))
        .agg(
            total("vlr_venda_bruta", IS_SALE).alias("list_value"),
            total("vlr_desconto", IS_SALE).alias("discounts"),
            total("vlr_acrescimo", IS_SALE).alias("surcharges"),
            total("vlr_devolucao").alias("returned_value"),
            total("vlr_venda").alias("revenue"),
            total("vlr_venda_com_desconto").alias("discounted_revenue"),
            total("vlr_venda_sem_desconto").alias("undiscounted_revenue"),
            total("vlr_cmv").alias("cost_of_goods"),
            total("lucro_bruto").alias("gross_profit"),
        )
        .withColumn("margin_pct", ratio("100 * gross_profit", "revenue"))
    )


def sales_cube(staging: DataFrame, products: DataFrame) -> DataFrame:
    """Build a cube of lines, orders, revenue and profit by year, province and category.

    Distinct order counts are non-additive because an order can span several cells. Lines are first
    aggregated by order at the finest grain, then repartitioned by order so that one row per order
    and cell can be flagged for each grouping set. The flags are additive, so all subtotals can be
    rolled up from the cell aggregates alone.
    """
    salted_lines = only(with_fact_columns(staging), IS_COUNTED).withColumns(
        {
            "sales_year": F.year("data_emissao"),
            "provincia": F.expr("ds_province"),
            "part": F.expr(f"pmod(hash(id_item), {KEY_PARTS})"),
        }
    )
    row_count = staging.count()
    sums = [total(name).alias(name) for name in _CUBE_SUMS]
    partial_sums = (
        repartition_by_row_count(
            with_category(salted_lines, products),
            row_count,
            "pedido",
            "part",
            *_CUBE_BITS,
        )
        .groupBy("pedido", "part", *_CUBE_BITS)
        .agg(*(total(expr).alias(name) for name, expr in _CUBE_SUMS.items()))
    )
    flags = _first_order_row_flags()
    cells = (
        repartition_by_row_count(partial_sums.drop("part"), row_count, "pedido")
        .withColumns(flags)
        .groupBy(*_CUBE_BITS)
        .agg(F.array(*map(F.count_if, flags)).alias("orders"), *sums)
    )
    return (
        _expand_grouping_sets(cells)
        .groupBy("rolled_up", *_CUBE_BITS)
        .agg(total("orders[rolled_up]").alias("orders"), *sums)
        .select(
            "rolled_up",
            *_CUBE_BITS,
            "lines",
            "orders",
            "units",
            "revenue",
            "gross_profit",
        )
    )


def _first_order_row_flags() -> dict[str, Column]:
    """Build flags for an order's first row in each cell, one per ``rolled_up`` value in order.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sorts
    cover all grouping sets.
    """
    dimensions, flags = list(_CUBE_BITS), {}
    for start in range(len(dimensions)):
        rotation = dimensions[start:] + dimensions[:start]
        window = Window.partitionBy("pedido").orderBy(*rotation)
        for prefix_len in range(len(dimensions) + 1):
            group_keys = "pedido", *rotation[:prefix_len]
            key_matches = (
                F.lag(name).over(window).eqNullSafe(F.col(name)) for name in group_keys
            )
            is_first = F.col("pedido").isNotNull() & ~reduce(and_, key_matches)
            flags.setdefault(
                sum(_CUBE_BITS[name] for name in rotation[prefix_len:]), is_first
            )
    return {f"first_{grouping_id}": flags[grouping_id] for grouping_id in sorted(flags)}


def _expand_grouping_sets(cells: DataFrame) -> DataFrame:
    """Replicate each row once per grouping set, setting rolled-up dimensions to null."""
    grouping_ids = F.expr(f"explode(sequence(0, {sum(_CUBE_BITS.values())}))")
    masked_dims = {
        name: f"if(rolled_up & {bit} = 0, {name}, NULL)"
        for name, bit in _CUBE_BITS.items()
    }
    return cells.withColumn("rolled_up", grouping_ids).withColumns(
        {name: F.expr(expr) for name, expr in masked_dims.items()}
    )


def sales_journal(staging: DataFrame) -> DataFrame:
    """Number all lines by raw timestamp string and ID, and add a running revenue total."""
    lines = with_fact_columns(staging).selectExpr(
        "id_item", "ts_order", "vlr_venda AS revenue"
    )
    sums = {"journal_no": "1", "running_revenue": "revenue"}
    journal = with_running_columns(lines, ["ts_order", "id_item"], sums=sums)
    return journal.select("journal_no", *lines.columns, "running_revenue")


def export_journal(staging: DataFrame, target: StoredTable) -> int:
    """Write the journal and return its row count.

    Reading the output files in filename order yields the rows in journal order.
    """
    return target.replace(sales_journal(staging).sortWithinPartitions("journal_no"))
