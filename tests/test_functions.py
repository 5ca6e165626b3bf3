"""Tests for column expressions against exact arithmetic and handwritten cases."""

import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.compare import assert_same
from tillstar.functions.dates import normalize_timestamp, parse_date, parse_timestamp
from tillstar.functions.numeric import rounded_ratio
from tillstar.functions.text import collated_max


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def assert_maps(request, spark):
    """Assert that an expression maps each ``value`` to its expected result, with ANSI on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def check(expression, cases: dict, data_type: str = "string") -> None:
        df = session.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        assert_same(df.select("value", expression.alias("result")), cases.items())

    return check


def exactly_rounded(
    numerator: Decimal, denominator: Decimal, places: int
) -> Decimal | None:
    if not denominator:
        return None
    scaled_ratio = Fraction(numerator) / Fraction(denominator) * 10**places
    return Decimal(
        f"{int(scaled_ratio + Fraction(1 if scaled_ratio > 0 else -1, 2))}E-{places}"
    )


@pytest.mark.parametrize("places", [0, 2, 3, 4])
def test_rounded_ratio_is_exact_at_and_near_ties(spark, places):
    rng = random.Random(places)
    pairs = [(2300, 40), (1, 0), (0, 7), (10**18 - 1, 1), (1, 10**18 - 1)]
    for _ in range(300):
        unit, odd = (
            rng.randrange(1, 10 ** rng.randrange(1, 14)),
            2 * rng.randrange(-500, 500) + 1,
        )
        divisor = rng.choice([-2, 2]) * 10**places * unit
        pairs += [
            (odd * unit + offset, divisor) for offset in (-1, 0, 1, rng.randrange(unit))
        ]
    operands = [
        (Decimal(num).scaleb(-4), Decimal(denom).scaleb(-4)) for num, denom in pairs
    ]
    df = spark.createDataFrame(operands, "top decimal(18,4), bottom decimal(18,4)")
    assert_same(
        df.withColumn("ratio", rounded_ratio("top", "bottom", places)),
        [(*pair, exactly_rounded(*pair, places)) for pair in operands],
    )


def test_parse_date_requires_exact_format_and_valid_date(assert_maps):
    invalid = [
        "2024",
        "2024-1-5",
        "2023-02-29",
        " 2024-01-05",
        "05/01/2024",
        "0000-01-01",
        None,
    ]
    valid = {"2024-02-29": date(2024, 2, 29), "2024-01-05 99:99": date(2024, 1, 5)}
    assert_maps(parse_date("value"), valid | dict.fromkeys(invalid))


def test_parse_timestamp_is_timezone_naive(assert_maps):
    invalid = [
        "2024-01-05 10:00",
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05\n",
    ]
    valid = {
        "2024-01-05": datetime(2024, 1, 5),
        "2024-01-05 03:04:05.999": datetime(2024, 1, 5, 3, 4, 5),
        "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
    }
    assert_maps(parse_timestamp("value"), valid | dict.fromkeys(invalid))


def test_normalize_timestamp_accepts_utc_offsets_and_custom_formats(assert_maps):
    cases = {
        "2024-01-05T10:00:00-03:00": "2024-01-05 10:00:00",
        "2024-01-05": "2024-01-05 00:00:00",
        "04/11/2018 00:30": "2018-11-04 00:30:00",
        "31/02/2024 10:00": None,
        "ontem": None,
    }
    assert_maps(normalize_timestamp("value", ["dd/MM/yyyy HH:mm"]), cases)


def test_collated_max_ignores_case_and_accents(spark):
    groups = {
        "Sapatos": ["Óculos", "Sapatos", "meias", None],
        "óculos": ["OCULOS", "óculos", "Óculos"],
        None: [None],
    }
    df = spark.createDataFrame(
        [(expected, text) for expected, group in groups.items() for text in group],
        "last string, t string",
    )
    assert_same(df.groupBy("last").agg(collated_max("t")), zip(groups, groups))
