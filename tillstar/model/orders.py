"""Orders and purchases. A purchase is a known customer's sales with the same order code and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.numeric import total
from tillstar.functions.sql import apply_sql
from tillstar.functions.text import yes_no_flag
from tillstar.model.fact import (
    HAS_CUSTOMER,
    HAS_ORDER,
    IS_DATED,
    IS_RETURN,
    IS_SALE,
    only,
)
from tillstar.model.lifecycle import LIFETIME_AMOUNTS
from tillstar.operators.running import with_running_columns
from tillstar.operators.skew import split_by_load

PURCHASE_COLUMNS = ("codigo_cliente", "pedido", "data_emissao")
# Sorts lines chronologically, with null dates first.
LINE_SORT_KEY = "struct(data_emissao, data_hora_emissao, id_item, ident_loja)"

_IS_PURCHASE = f"{IS_SALE} AND {HAS_CUSTOMER}"
_CUSTOMER_WINDOW = "(PARTITION BY codigo_cliente ORDER BY data_emissao)"
_CUSTOMER_DAY_WINDOW = "(PARTITION BY codigo_cliente, data_emissao ORDER BY pedido)"


def get_distinct_purchases(fact: DataFrame) -> DataFrame:
    """Return the distinct purchases, treating a null order code or date as a regular value."""
    return only(fact, IS_SALE, HAS_CUSTOMER).select(*PURCHASE_COLUMNS).distinct()


def order_sequence(fact: DataFrame, *, busy: Sequence[str] | None = None) -> DataFrame:
    """Number each customer's purchases by date and order code, adding the previous order and gap.

    If ``busy`` lists the hot customer keys, the remaining lines are shuffled only once, with the
    same result.
    """
    if busy is None:
        return build_purchase_sequence(get_distinct_purchases(fact), sample_from=fact)
    hot_lines, regular_lines = split_by_load(fact, "codigo_cliente", busy)
    over_clause = "OVER (PARTITION BY codigo_cliente ORDER BY data_emissao, pedido)"
    numbered = get_distinct_purchases(
        regular_lines.repartition("codigo_cliente")
    ).selectExpr(
        "*",
        f"count(*) {over_clause} AS pos_pedido",
        f"lag(struct(pedido, data_emissao)) {over_clause} AS earlier",
    )
    sequence = numbered.selectExpr(*_sequence_columns())
    return sequence.union(order_sequence(hot_lines)) if busy else sequence


def build_purchase_sequence(
    purchases: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Build the order sequence from distinct purchases.

    A purchase with the same order code as the previous one is an exchange, not a repeat purchase,
    so it has no previous order. The same applies when either code is null.
    """
    numbered = with_running_columns(
        purchases,
        ["data_emissao", "pedido"],
        partition_by=["codigo_cliente"],
        sums={"pos_pedido": "1"},
        previous={"earlier": "struct(pedido, data_emissao)"},
        sample_from=sample_from,
    )
    return numbered.selectExpr(*_sequence_columns())


def order_sequence_sql(fact: str) -> str:
    """Build ``order_sequence`` SQL that tolerates skew without knowing the hot keys in advance.

    Purchases are numbered within each day, then offset by the customer's count on earlier days.
    The offset is computed on each day's first purchase and propagated to the rest. The fact table
    is scanned once, and a window partition holds either one day or one purchase per day.
    """
    return f"""
        WITH bought AS (
            SELECT DISTINCT {", ".join(PURCHASE_COLUMNS)} FROM {fact} WHERE {_IS_PURCHASE}
        ), in_day AS (
            SELECT *, row_number() OVER {_CUSTOMER_DAY_WINDOW} AS place,
                lag(pedido) OVER {_CUSTOMER_DAY_WINDOW} AS code_before,
                count(*) OVER whole_day AS purchases, max(pedido) OVER whole_day AS last_code
            FROM bought
            WINDOW whole_day AS (PARTITION BY codigo_cliente, data_emissao)
        ), across_days AS (
            SELECT *, (sum(purchases) OVER same_place) - purchases AS before,
                if(place = 1, lag(struct(last_code AS pedido, data_emissao)) OVER same_place,
                    struct(code_before AS pedido, data_emissao)) AS earlier
            FROM in_day
            WINDOW same_place AS (PARTITION BY codigo_cliente, place ORDER BY data_emissao)
        )
        SELECT {", ".join(_sequence_columns())} FROM (
            SELECT *, first(before) OVER {_CUSTOMER_DAY_WINDOW} + place AS pos_pedido FROM across_days
        )"""


def _sequence_columns() -> list[str]:
    previous_exprs = {
        "pedido_anterior": "earlier.pedido",
        "data_pedido_anterior": "earlier.data_emissao",
        "pos_pedido_anterior": "pos_pedido - 1",
        "dias_entre_compras": "datediff(data_emissao, earlier.data_emissao)",
    }
    if_new_order = "if(earlier.pedido <> pedido, {}, NULL) AS {}".format
    return [
        *PURCHASE_COLUMNS,
        "pos_pedido",
        *map(if_new_order, previous_exprs.values(), previous_exprs),
    ]


def daily_purchase_gaps(fact: DataFrame) -> DataFrame:
    """Compute the order sequence's gaps per customer and day, without numbering the purchases."""
    customer_days = apply_sql(only(fact, _IS_PURCHASE), customer_days_sql)
    return customer_days.select(
        "codigo_cliente", "data_emissao", "zero_gaps", "opening_gap"
    )


def customer_days_sql(fact: str) -> str:
    """Build SQL for the amounts, first and last line, gaps and ``first_day`` per customer and day.

    Within a day, every order code after the first has a gap of 0 days (``zero_gaps``). Only the
    day's first purchase can have a longer gap (``opening_gap``). The window therefore processes
    one row per calendar day, however many orders a customer has.
    """
    amount_sums = ", ".join(f"sum({amount}) AS {amount}" for amount in LIFETIME_AMOUNTS)
    return f"""
        WITH by_purchase AS (
            SELECT codigo_cliente, data_emissao, {_IS_PURCHASE} AS buys,
                if({_IS_PURCHASE}, pedido, NULL) AS code, {amount_sums},
                min({LINE_SORT_KEY}) AS first_line, max({LINE_SORT_KEY}) AS last_line
            FROM {fact} GROUP BY ALL
        ), days AS (
            SELECT codigo_cliente, data_emissao, bool_or(buys) AS has_purchase, {amount_sums},
                min(first_line) AS first_line, max(last_line) AS last_line,
                if({IS_DATED}, greatest(count(code) - 1, 0), 0) AS zero_gaps,
                if(count(code) = count_if(buys), min(code), NULL) AS first_code,
                max(code) AS last_code
            FROM by_purchase GROUP BY codigo_cliente, data_emissao
        ), in_order AS (
            SELECT *, first(data_emissao) OVER {_CUSTOMER_WINDOW} AS first_day,
                lag(if(has_purchase, struct(data_emissao, last_code), NULL)) IGNORE NULLS
                    OVER {_CUSTOMER_WINDOW} AS earlier
            FROM days
        )
        SELECT *, if(earlier.last_code <> first_code,
            datediff(data_emissao, earlier.data_emissao), NULL) AS opening_gap
        FROM in_order"""


def order_discount(fact: DataFrame) -> DataFrame:
    """Flag orders with any discounted line and attribute each order to one customer.

    Customers can share an order code. The order is attributed to the customer on its first
    discounted line or, if there is none, on its first line. Lines with a null code form one order.
    """
    attributed = (
        apply_sql(fact, _attribution_candidates_sql)
        .groupBy("pedido")
        .agg(F.min("claim").alias("claim"))
    )
    discount_flag = yes_no_flag("NOT claim.undiscounted").alias("possui_desconto")
    return attributed.select(
        "pedido", "claim.id_item", "claim.codigo_cliente", discount_flag
    )


def customer_orders_sql(fact: str) -> str:
    """Build SQL counting the orders each customer appears in, and attributed orders by discount status.

    A single shuffle both counts the attribution candidates per customer and selects one per order.
    """
    count_attributed = "sum(bigint(pedido IS NOT NULL AND {})) FILTER (WHERE winner IS NOT NULL)".format
    return f"""
        SELECT nvl(claimant, winner.codigo_cliente) AS codigo_cliente,
            sum(orders) AS nro_pedidos_cliente,
            {count_attributed("NOT winner.undiscounted")} AS nro_pedidos_com_desconto,
            {count_attributed("winner.undiscounted")} AS nro_pedidos_sem_desconto
        FROM (
            SELECT if(by_order, pedido, NULL) AS pedido,
                if(by_order, NULL, claim.codigo_cliente) AS claimant,
                min(if(by_order, claim, NULL)) AS winner,
                count(if(by_order, NULL, pedido)) AS orders
            FROM (SELECT *, explode(array(true, false)) AS by_order FROM ({_attribution_candidates_sql(fact)}))
            GROUP BY 1, 2
        )
        GROUP BY 1"""


def _attribution_candidates_sql(fact: str) -> str:
    """Build SQL for one ``claim`` struct per order and customer; the minimum determines attribution."""
    first_discounted_id = "min(if(possui_desconto = 'S', id_item, NULL))"
    return f"""
        SELECT pedido, struct({first_discounted_id} IS NULL AS undiscounted,
            nvl({first_discounted_id}, min(id_item)) AS id_item, codigo_cliente) AS claim
        FROM {fact} GROUP BY pedido, codigo_cliente"""


def order_summary(fact: DataFrame) -> DataFrame:
    """Compute the date range, basket size, net revenue, profit and status per order code."""
    status = f"""
        CASE WHEN bool_or({IS_SALE}) AND bool_or({IS_RETURN}) THEN 'mixed'
             WHEN bool_or({IS_SALE}) THEN 'sale'
             WHEN bool_or({IS_RETURN}) THEN 'return'
             ELSE 'review' END"""
    return (
        only(fact, HAS_ORDER)
        .groupBy("pedido")
        .agg(
            F.min("data_emissao").alias("first_day"),
            F.max("data_emissao").alias("last_day"),
            F.count("*").alias("lines"),
            F.count_distinct("sku").alias("products"),
            total("qtd_venda").alias("units"),
            total("vlr_venda").alias("revenue"),
            total("lucro_bruto").alias("gross_profit"),
            F.expr(status).alias("status"),
        )
    )
