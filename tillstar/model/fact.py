"""The sales fact table: every staging line with its keys, completeness flags and signed amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import parse_date, parse_timestamp
from tillstar.functions.numeric import money, rounded_ratio
from tillstar.functions.sql import select_list, sql_text
from tillstar.functions.text import customer_code, store_key, yes_no_flag
from tillstar.schema import ANONYMOUS, RETURN, REVIEW, SALE

# SQL predicates on fact rows.
IS_SALE = f"tipo_movimento = '{SALE}'"
IS_RETURN = f"tipo_movimento = '{RETURN}'"
IS_COUNTED = f"tipo_movimento <> '{REVIEW}'"
IS_DATED = "data_emissao IS NOT NULL"
IS_TIMED = "data_hora_emissao IS NOT NULL"
HAS_CUSTOMER = f"codigo_cliente <> '{ANONYMOUS}'"
HAS_ORDER = "pedido IS NOT NULL"
HAS_PRODUCT = "sku IS NOT NULL"
HAS_STORE = "ident_loja IS NOT NULL"
HAS_PRICE = "preco_unit IS NOT NULL"

# The output columns, in the order that reports expect.
FACT_COLUMNS = """
    id_item pedido tipo_movimento data_emissao data_hora_emissao
    codigo_cliente informado_cliente loja informado_loja ident_loja sku informado_produto
    preco_bruto informado_preco_bruto preco_unit preco_custo informado_preco_custo
    quantidade valor qtd_venda vlr_venda vlr_venda_bruta qtd_devolucao vlr_devolucao
    vlr_desconto vlr_acrescimo vlr_cmv possui_desconto
    vlr_venda_com_desconto vlr_venda_sem_desconto lucro_bruto margem_bruta
""".split()

# Each signed amount is a per-unit value multiplied by the signed quantity.
_PER_UNIT_EXPRS = {
    "vlr_venda": "preco_unit",
    "vlr_venda_bruta": "preco_bruto",
    "vlr_desconto": "if(_markdown < 0, 0, _markdown)",
    "vlr_acrescimo": "if(_markdown > 0, 0, -_markdown)",
    "vlr_cmv": "preco_custo",
    "lucro_bruto": "_unit_profit",
}

# The condition for each completeness flag. A list price or cost of 0 means unknown.
_PRESENCE_FLAGS = {
    "informado_cliente": "cd_customer IS NOT NULL",
    "informado_loja": "ds_store IS NOT NULL",
    "informado_produto": "cd_sku IS NOT NULL",
    "informado_preco_bruto": "vl_full_price <> 0",
    "informado_preco_custo": "vl_cost <> 0",
}


def fact_sales(staging: DataFrame) -> DataFrame:
    """Build one fact row per staging line. This is a projection, so it also works on a stream.

    Signed measures are positive for sales and negative for returns, so the two net out.
    A line that is neither is marked for review and has null signed measures.
    """
    return with_fact_columns(staging).selectExpr(*FACT_COLUMNS)


def with_fact_columns(lines: DataFrame) -> DataFrame:
    """Add the fact columns while keeping the input columns, for jobs that need both."""
    for columns in _steps():
        lines = lines.withColumns(columns)
    return lines.drop("_sign", "_markdown", "_unit_profit")


def fact_sales_sql(staging: str) -> str:
    """Build the ``fact_sales`` SQL for the given staging table."""
    for columns in _steps():
        staging = f"(SELECT *, {select_list(columns)} FROM {staging})"
    return f"SELECT {', '.join(FACT_COLUMNS)} FROM {staging}"


def only(fact: DataFrame, *conditions: str) -> DataFrame:
    """Filter to the rows that satisfy all the conditions."""
    return fact.filter(" AND ".join(f"({condition})" for condition in conditions))


def _steps() -> list[dict[str, Column]]:
    """Return the derived columns in steps; each step may reference columns from earlier ones."""
    return [
        _descriptive_columns(),
        _unit_columns(),
        _amount_columns(),
        _discount_split_columns(),
    ]


def _case_by_movement_type(
    sale_expr: str, return_expr: str, default_expr: str
) -> Column:
    """Build a CASE on the movement type, inferred from unit counts. Returned units are negative."""
    return F.expr(
        f"CASE WHEN qt_ordered_units > 0 AND qt_returned_units = 0 THEN {sale_expr}"
        f" WHEN qt_ordered_units = 0 AND qt_returned_units < 0 THEN {return_expr} ELSE {default_expr} END"
    )


def _descriptive_columns() -> dict[str, Column]:
    return {
        "pedido": F.expr("cd_order"),
        "tipo_movimento": _case_by_movement_type(
            f"'{SALE}'", f"'{RETURN}'", f"'{REVIEW}'"
        ),
        "_sign": _case_by_movement_type("1", "-1", "NULL"),
        "data_emissao": parse_date("ts_order"),
        "data_hora_emissao": parse_timestamp("ts_order"),
        "codigo_cliente": F.expr(
            f"nvl({sql_text(customer_code('cd_customer'))}, '{ANONYMOUS}')"
        ),
        "loja": F.expr("ds_store"),
        "ident_loja": store_key("ds_store", "ds_province"),
        "sku": F.expr("cd_sku"),
        "preco_bruto": F.expr("if(vl_full_price <> 0, vl_full_price, vl_price)"),
        "preco_unit": F.expr("vl_price"),
        "preco_custo": F.expr("coalesce(vl_cost, 0)"),
        "quantidade": F.expr("bigint(qt_ordered_units) - qt_returned_units"),
        **{flag: yes_no_flag(condition) for flag, condition in _PRESENCE_FLAGS.items()},
    }


def _unit_columns() -> dict[str, Column]:
    return {
        "qtd_venda": F.expr("_sign * quantidade"),
        "qtd_devolucao": F.expr("int(_sign < 0) * quantidade"),
        "_markdown": F.expr("preco_bruto - preco_unit"),
        "_unit_profit": F.expr("preco_unit - preco_custo"),
    }


def _amount_columns() -> dict[str, Column]:
    # Quantity cancels out of the margin, so a return has the same margin as its sale.
    margin = rounded_ratio("100 * _unit_profit", "preco_unit", places=3)
    return {
        **{
            name: money(f"{per_unit} * qtd_venda")
            for name, per_unit in _PER_UNIT_EXPRS.items()
        },
        "valor": money("preco_unit * quantidade"),
        "vlr_devolucao": money("if(_sign > 0, 0, preco_unit * qtd_devolucao)"),
        "margem_bruta": F.expr(f"if(_sign IS NULL, NULL, {sql_text(margin)})"),
    }


def _discount_split_columns() -> dict[str, Column]:
    is_discounted = "_sign IS NOT NULL AND preco_bruto > preco_unit"
    is_undiscounted = "_sign IS NOT NULL AND preco_bruto <= preco_unit"
    return {
        "possui_desconto": yes_no_flag(is_discounted),
        "vlr_venda_com_desconto": F.expr(f"if({is_discounted}, vlr_venda, 0)"),
        "vlr_venda_sem_desconto": F.expr(f"if({is_undiscounted}, vlr_venda, 0)"),
    }
