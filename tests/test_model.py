"""Test the model tables against hand-computed results for 21 synthetic sales lines."""

from datetime import date, timedelta

import pytest

import tillstar
from tests.builders import line, staging, parse_table
from tests.compare import assert_same, records
from tillstar.model import customers, queries
from tillstar.model.spellings import fold_keys
from tillstar.schema import STAGING_SCHEMA, SchemaError, conform_to_schema
from tillstar.sources.datasets import read_staging

pytestmark = pytest.mark.usefixtures("side_by_side")

LINES = """
     1 | A1 | 2023-12-02 10:00:00 | 1.0  | Centro | SP | K1 | Bolsas  | 100 |  80 | 50 | 2 |  0
     2 | A1 | 2023-12-02 10:00:00 | 1.0  | Centro | SP | K2 |         |  50 |  50 | 20 | 1 |  0
     3 | A2 | 2024-01-01 09:00:00 | 1    | Praia  | RJ | K1 | Sapatos | 100 | 120 | 50 | 1 |  0
     4 | A3 | 2024-03-01 09:00:00 | 1.0  | Praia  | RJ | K1 | Óculos  |   0 |  90 |    | 1 |  0
     5 | B1 | 2023-12-20 12:00:00 | 2.0  | Centro | SP | K3 | Cintos  | 100 |  70 | 40 | 1 |  0
     6 | B2 | 2024-01-05 12:00:00 | 2.0  | Praia  | RJ | K3 |         | 100 |  70 | 40 | 0 | -1
     7 | C1 | 2024-05-01 12:00:00 | 3.0  | Centro | SP | K3 | Cintos  | 100 | 100 | 40 | 1 |  0
     8 | C1 | 2024-05-03 12:00:00 | 3.0  | Centro | SP | K3 | Cintos  | 100 | 100 | 40 | 0 | -1
     9 | D1 | 2022-03-01 12:00:00 | 4.0  | Centro |    | K2 |         |  50 |  50 | 20 | 1 |  0
    10 | D1 | 2022-04-01 12:00:00 | 4.0  | Centro | SP | K2 |         |  50 |  50 | 20 | 1 |  0
    11 | D2 | 2024-04-01 12:00:00 | 4.0  | Centro | SP | K2 |         |  50 |  40 | 20 | 1 |  0
    12 | E1 | 2021-06-01 12:00:00 | 5.0  | Centro | SP | K2 |         |  50 |  50 | 20 | 1 |  0
    13 | E2 | 2024-06-01 08:00:00 | 5.0  | Centro | SP | K2 |         |  50 |  50 | 20 | 1 |  0
    14 | E3 | 2024-06-01 18:00:00 | 5.0  | Praia  | RJ | K2 |         |  50 |   0 | 20 | 1 |  0
    15 | F1 | 2024-02-01 12:00:00 | 6.0  | Centro | SP | K2 |         |  50 |  50 | 20 | 1 | -1
    16 | G1 | 2024-07-01 12:00:00 |      |        |    |    |         |     |  30 |  0 | 1 |  0
    17 | H1 |                     | 7.0  | Praia  | RJ | K2 |         |  50 |  50 | 20 | 1 |  0
    18 | H2 | 2024-08-01 12:00:00 | 7.0  | Centro | SP | K2 |         |  50 |  45 | 20 | 1 |  0
    19 | H2 | 2024-08-01 12:00:00 | 8.0  | Centro | SP | K2 |         |  50 |  50 | 20 | 1 |  0
    20 | I1 | 2024-09-01 12:00:00 | 9.0  | Centro | SP | K2 |         |  50 |  60 | 20 | 0 | -2
    21 |    | 2024-10-01 12:00:00 | 10.0 | Centro | SP | K2 |         |  50 |     | 20 | 1 |  0
"""


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(parse_table(STAGING_SCHEMA, LINES))


@pytest.fixture(scope="module")
def fact(lines):
    return tillstar.fact_sales(lines)


def assert_columns_equal(df, columns: str, expected: str) -> None:
    actual = df.select(*columns.split())
    assert_same(actual, parse_table(actual.schema, expected))


def test_fact_amounts_are_signed_by_transaction_type(fact):
    assert_columns_equal(
        fact.filter("id_item IN (1, 2, 3, 4, 6, 14, 15, 18, 20, 21)"),
        """id_item tipo_movimento quantidade qtd_venda vlr_venda vlr_venda_bruta vlr_devolucao
        vlr_desconto vlr_acrescimo vlr_cmv possui_desconto lucro_bruto margem_bruta""",
        """
         1 | Venda     | 2 |  2 |  160 |  200 |   0 |  40 |   0 | 100 | S |  60 |  37.500
         2 | Venda     | 1 |  1 |   50 |   50 |   0 |   0 |   0 |  20 | N |  30 |  60.000
         3 | Venda     | 1 |  1 |  120 |  100 |   0 |   0 |  20 |  50 | N |  70 |  58.333
         4 | Venda     | 1 |  1 |   90 |   90 |   0 |   0 |   0 |   0 | N |  90 | 100.000
         6 | Devolução | 1 | -1 |  -70 | -100 |  70 | -30 |   0 | -40 | S | -30 |  42.857
        14 | Venda     | 1 |  1 |    0 |   50 |   0 |  50 |   0 |  20 | S | -20 |
        15 | Avaliar   | 2 |    |      |      |     |     |     |     | N |     |
        18 | Venda     | 1 |  1 |   45 |   50 |   0 |   5 |   0 |  20 | S |  25 |  55.556
        20 | Devolução | 2 | -2 | -120 | -100 | 120 |   0 | -20 | -40 | N | -80 |  66.667
        21 | Venda     | 1 |  1 |      |   50 |   0 |     |     |  20 | N |     |
        """,
    )


def test_fact_flags_and_fills_missing_values(fact):
    assert_columns_equal(
        fact.filter("id_item IN (1, 4, 9, 16)"),
        """id_item codigo_cliente ident_loja preco_bruto preco_custo informado_cliente
        informado_loja informado_produto informado_preco_bruto informado_preco_custo""",
        """
         1 | 1             | Centro - SP | 100 | 50 | S | S | S | S | S
         4 | 1             | Praia - RJ  |  90 |  0 | S | S | S | N | N
         9 | 4             |             |  50 | 20 | S | S | S | S | S
        16 | Não Informado |             |  30 |  0 | N | N | N | N | N
        """,
    )


def test_order_sequence_skips_exchanges_with_same_order_code(fact):
    assert_columns_equal(
        tillstar.order_sequence(fact),
        "*",
        """
        1  | A1 | 2023-12-02 | 1 |    |            |   |
        1  | A2 | 2024-01-01 | 2 | A1 | 2023-12-02 | 1 | 30
        1  | A3 | 2024-03-01 | 3 | A2 | 2024-01-01 | 2 | 60
        2  | B1 | 2023-12-20 | 1 |    |            |   |
        3  | C1 | 2024-05-01 | 1 |    |            |   |
        4  | D1 | 2022-03-01 | 1 |    |            |   |
        4  | D1 | 2022-04-01 | 2 |    |            |   |
        4  | D2 | 2024-04-01 | 3 | D1 | 2022-04-01 | 2 | 731
        5  | E1 | 2021-06-01 | 1 |    |            |   |
        5  | E2 | 2024-06-01 | 2 | E1 | 2021-06-01 | 1 | 1096
        5  | E3 | 2024-06-01 | 3 | E2 | 2024-06-01 | 2 | 0
        7  | H1 |            | 1 |    |            |   |
        7  | H2 | 2024-08-01 | 2 | H1 |            | 1 |
        8  | H2 | 2024-08-01 | 1 |    |            |   |
        10 |    | 2024-10-01 | 1 |    |            |   |
        """,
    )


def test_profile_values_labels_and_discounts(fact):
    assert_columns_equal(
        tillstar.customer_profile(fact),
        """codigo_cliente vlr_venda_total vlr_venda_2024 vlr_venda_2023 vlr_venda_2022
        nro_pedidos_cliente qualificacao cliente_devolucao nro_pedidos_com_desconto
        nro_pedidos_sem_desconto part_desconto cliente_desconto""",
        """
        1             |  420 |  210 | 210 |   0 | 3 | Recorrente | N | 1 | 2 |  33 | N
        2             |    0 |  -70 |  70 |   0 | 2 | Perdido    | S | 2 | 0 | 100 | S
        3             |    0 |    0 |   0 |   0 | 1 | Devolução  | S | 0 | 1 |   0 | N
        4             |  140 |   40 |   0 | 100 | 2 | Reativado  | N | 1 | 1 |  50 | S
        5             |  100 |   50 |   0 |   0 | 3 | Novo       | N | 1 | 2 |  33 | N
        6             |      |      |   0 |   0 | 1 | Avaliar    | N | 0 | 1 |   0 | N
        7             |   95 |   45 |   0 |   0 | 2 | Novo       | N | 1 | 1 |  50 | S
        8             |   50 |   50 |   0 |   0 | 1 | Novo       | N |   |   |     |
        9             | -120 | -120 |   0 |   0 | 1 | Avaliar    | N | 0 | 1 |   0 | N
        10            |      |      |   0 |   0 | 0 | Avaliar    | N | 0 | 0 |     |
        Não Informado |   30 |   30 |   0 |   0 | 1 | Novo       | N | 0 | 1 |   0 | N
        """,
    )


def test_profile_history_and_retention(fact):
    assert_columns_equal(
        tillstar.customer_profile(fact),
        """codigo_cliente data_primeira_compra ident_loja_primeira_compra data_ultima_compra
        ident_loja_ultima_compra dias_entre_compras retido_30_dias retido_60_dias
        nro_retido_365_dias""",
        """
        1             | 2023-12-02 | Centro - SP | 2024-03-01 | Praia - RJ  |  45 | S | S | 1
        2             | 2023-12-20 | Centro - SP | 2024-01-05 | Praia - RJ  |     | N | N | 0
        3             | 2024-05-01 | Centro - SP | 2024-05-03 | Centro - SP |     | N | N | 0
        4             | 2022-03-01 |             | 2024-04-01 | Centro - SP | 731 | N | S | 1
        5             | 2021-06-01 | Centro - SP | 2024-06-01 | Praia - RJ  | 548 | N | N | 0
        6             | 2024-02-01 | Centro - SP | 2024-02-01 | Centro - SP |     | N | N | 0
        7             |            | Praia - RJ  | 2024-08-01 | Centro - SP |     | N | N | 0
        8             | 2024-08-01 | Centro - SP | 2024-08-01 | Centro - SP |     | N | N | 0
        9             | 2024-09-01 | Centro - SP | 2024-09-01 | Centro - SP |     | N | N | 0
        10            | 2024-10-01 | Centro - SP | 2024-10-01 | Centro - SP |     | N | N | 0
        Não Informado |            |             |            |             |     | N | N | 0
        """,
    )


def test_dimensions(lines, fact):
    stores = [(1, "Centro", "SP", "Centro - SP"), (1, "Praia", "RJ", "Praia - RJ")]
    assert_same(tillstar.dim_store(lines), [*stores, (1, "Centro", None, None)])
    products = [("K1", "Sapatos", 1), ("K2", "Não Informada", 1), ("K3", "Cintos", 1)]
    assert_same(tillstar.dim_product(lines), products)
    labels = "Recorrente Perdido Devolução Reativado Novo Avaliar Novo Novo Avaliar Avaliar".split()
    known_customers = [(str(code), label, 1) for code, label in enumerate(labels, 1)]
    assert_same(tillstar.dim_customer(fact), known_customers)


def test_profile_uses_custom_year_horizons_and_discount_threshold(fact):
    profile = tillstar.customer_profile(
        fact, 2023, horizons=[29, 31], discount_threshold=33
    )
    assert_columns_equal(
        profile.filter("codigo_cliente IN ('1', '4', '5')"),
        "codigo_cliente vlr_venda_2021 qualificacao retido_29_dias retido_31_dias cliente_desconto",
        """
        1 |  0 | Novo    | N | S | S
        4 |  0 | Perdido | N | S | S
        5 | 50 | Perdido | N | N | S
        """,
    )


def test_retention_excludes_first_day_and_includes_last_day(spark):
    horizons = customers.RETENTION_HORIZONS
    gaps = {0, 1, *horizons, *(days + 1 for days in horizons)}
    sales = [
        line(cd_customer=str(gap), ts_order=str(date(2023, 1, 1) + timedelta(days)))
        for gap in gaps
        for days in (0, gap)
    ]
    retention = customers.customer_retention(tillstar.fact_sales(staging(spark, sales)))
    assert_same(
        retention.select(
            "codigo_cliente", *(f"nro_retido_{days}_dias" for days in horizons)
        ),
        [(str(gap), *(int(1 <= gap <= days) for days in horizons)) for gap in gaps],
    )


def test_discount_share_is_rounded_before_threshold_comparison(spark):
    sales = [
        line(
            cd_customer=str(total),
            cd_order=f"{total}-{n}",
            vl_price=40 if n < discounted else 50,
        )
        for discounted, total in [(1, 3), (23, 40), (67, 200)]
        for n in range(total)
    ]
    shares = customers.customer_discount(tillstar.fact_sales(staging(spark, sales)))
    assert_same(
        shares.select("codigo_cliente", "part_desconto", "cliente_desconto"),
        [("3", 33, "N"), ("40", 58, "S"), ("200", 34, "S")],
    )


def test_line_amounts_reconcile(spark, data_dirs):
    priced_lines = queries.fact_sales(spark, data_dirs["odd"]).filter(
        "vlr_venda IS NOT NULL"
    )
    invariants = [
        "vlr_venda = vlr_venda_bruta - vlr_desconto + vlr_acrescimo",
        "vlr_venda = vlr_venda_com_desconto + vlr_venda_sem_desconto",
        "vlr_venda = vlr_cmv + lucro_bruto",
    ]
    assert all(
        priced_lines.selectExpr(
            *(f"bool_and(({expr}) IS TRUE)" for expr in invariants)
        ).first()
    )


def test_profile_is_independent_of_input_order_and_satisfies_invariants(
    spark, data_dirs
):
    lines = read_staging(spark, data_dirs["odd"])
    profile = tillstar.customer_profile(tillstar.fact_sales(lines)).toArrow()
    shuffled = lines.repartition(5).sortWithinPartitions("id_item", ascending=False)
    assert_same(tillstar.customer_profile(tillstar.fact_sales(shuffled)), profile)
    for row in records(profile):
        segments = [
            row[f"nro_clientes_{kind}"]
            for kind in ("novos", "recorrentes", "reativados")
        ]
        assert sum(segments) == row["nro_clientes_ativos"]
        retained = [
            row[f"nro_retido_{days}_dias"] for days in customers.RETENTION_HORIZONS
        ]
        assert retained == sorted(retained)


def test_fold_keys_normalizes_to_first_loaded_spelling(spark):
    stores = ["Pátio", "PATIO", "Pátio", "Pátio ", None]
    normalized = fold_keys(staging(spark, [line(ds_store=store) for store in stores]))
    assert normalized.columns == STAGING_SCHEMA.names
    assert_same(
        normalized.select("id_item", "ds_store"),
        enumerate(["Pátio", "Pátio", "Pátio", "Pátio ", None], 1),
    )


def test_schema_error_reports_missing_columns_and_type_mismatches(lines):
    invalid_lines = lines.drop("cd_sku").withColumn(
        "vl_price", lines.vl_price.cast("double")
    )
    with pytest.raises(SchemaError, match="cd_sku .* absent; vl_price .* double"):
        conform_to_schema(invalid_lines, STAGING_SCHEMA)
