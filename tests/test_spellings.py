"""Test case- and accent-insensitive key matching."""

import unicodedata

import pyarrow.parquet as pq
import pytest

from tests.builders import line, staging
from tests.compare import assert_same
from tillstar.model import queries
from tillstar.model.spellings import customer_profile_folded, fold_keys

pytestmark = pytest.mark.usefixtures("side_by_side")


def plain(text: str | None) -> str | None:
    """Lowercase and strip accents, restoring the model's unknown-customer placeholder."""
    decomposed = text and unicodedata.normalize("NFD", text.lower())
    normalized = decomposed and "".join(
        char for char in decomposed if not unicodedata.combining(char)
    )
    return normalized and normalized.replace("nao informado", "Não Informado")


def test_customer_code_suffix_is_stripped_before_normalization(spark):
    codes = ["ab1.0", "ÁB1", "AB1.2.3", "ab1 ", "NAO INFORMADO.0", None]
    normalized = fold_keys(
        staging(spark, [line(cd_customer=code) for code in codes]), ["cd_customer"]
    )
    expected = ["ab1", "ab1", "ab1", "ab1 ", "Não Informado", None]
    assert_same(normalized.select("id_item", "cd_customer"), enumerate(expected, 1))


def test_customer_order_and_store_keys_ignore_case_and_accents(spark):
    lines = [
        line(
            cd_customer="ab1.0", cd_order="a1", ts_order="2024-05-01", ds_store="Pátio"
        ),
        line(cd_customer="ÁB1", cd_order="B2", ts_order="2024-05-01"),
        line(
            cd_customer="AB1",
            cd_order="b2",
            ts_order="2024-05-11",
            ds_store="PATIO",
            vl_price=9,
        ),
        line(cd_customer="nao informado", cd_order="Á1"),
        line(cd_customer=None, cd_order="A1"),
    ]
    profile = customer_profile_folded(staging(spark, lines)).select(
        "first_id_item",
        "codigo_cliente",
        "nro_pedidos_cliente",
        "nro_pedidos_com_desconto",
        "dias_entre_compras",
        "ident_loja_ultima_compra",
    )
    # B2 sorts after a1, so the sale ten days later is an exchange, and the only gap is 0.
    assert_same(
        profile,
        [(1, "ab1", 2, 1, 0, "Pátio - SP"), (4, "Não Informado", 1, None, None, None)],
    )
