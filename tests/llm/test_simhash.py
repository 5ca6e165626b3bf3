"""Tests for SimHash fingerprints and grouping against brute-force reference implementations."""

import itertools
import random
import re

import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    reference_components,
    documents,
    sample,
    with_conflicting_columns,
    words,
)
from tillstar.llm import queries, simhash

pytestmark = pytest.mark.usefixtures("side_by_side")


def fingerprint_of(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def groups_of(hashes: dict[int, int], max_distance: int) -> dict[int, int]:
    pairs = itertools.combinations(hashes, 2)
    edges = [
        (a, b) for a, b in pairs if (hashes[a] ^ hashes[b]).bit_count() <= max_distance
    ]
    return reference_components(hashes, edges)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "one two three four five",
        " ".join(map(str, range(150_000))),
    ]
    actual = documents(spark, texts).select("doc_id", simhash.fingerprint()).collect()
    assert [bits % 2**64 for _, bits in sorted(actual)] == list(
        map(fingerprint_of, texts)
    )


@pytest.mark.parametrize(
    "distance, cell_variants",
    [
        *((distance, simhash.CELL_VARIANTS) for distance in (0, 3, 4)),
        (4, 9000),
        (4, 1500),
        (2, 8),
    ],
)
def test_groups_match_all_pairs_comparison(spark, distance, cell_variants):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(300):
        flipped_bits = rng.sample(range(rng.choice([12, 64])), rng.randrange(8))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    hashes = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    signed = [(doc_id, value - (value >> 63 << 64)) for doc_id, value in hashes.items()]
    df = spark.createDataFrame(
        [*signed, (None, 0), (999, None)], "doc_id long, fingerprint long"
    )
    actual = by_id(simhash.fingerprint_groups(df, distance, cell_variants))
    expected = groups_of(hashes, distance) | {None: None, 999: None}
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected


@pytest.mark.parametrize("count", [500_000, 15_000_000, 40_000_000_000])
def test_uses_fewest_partition_bits_within_load_factor(count):
    first_width, *remaining_widths = simhash._partition_bit_widths(
        count, 2, simhash.CELL_VARIANTS
    )
    load_factor = count * 2081 / 2**first_width / simhash.CELL_VARIANTS
    assert simhash.CELL_LOAD_FACTOR / 2 < load_factor <= simhash.CELL_LOAD_FACTOR
    assert first_width + sum(remaining_widths) == 64


def test_groups_match_reference_on_sample_data(spark, data_dirs):
    hashes = {
        doc["doc_id"]: fingerprint_of(doc["text"])
        for doc in sample(data_dirs["sf0.001"])
    }
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", root)
        for doc_id, root in groups_of(hashes, 4).items()
    ]
    actual = queries.near_duplicate_texts(spark, data_dirs["sf0.001"]).collect()
    assert sorted(actual) == sorted(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    texts = [
        "A b c d e",
        "a  b c d e",
        "a b c d e",
        "other",
        "other",
        None,
        " ",
        "a b c d e",
    ]
    docs = documents(spark, texts, doc_id=[3, 2, 4, 5, 5, 6, 7, None])
    docs = with_conflicting_columns(
        docs, "_key", "fingerprint", "stays", "component_id"
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert by_id(deduplicated).keys() == {2, 5, 6, None}
