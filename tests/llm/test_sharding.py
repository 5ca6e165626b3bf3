"""Tests that shards are balanced, contiguous and deterministic, and co-locate duplicate texts."""

import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    count_python_operators,
    sample,
    with_conflicting_columns,
)
from tillstar.llm import queries
from tillstar.llm.sharding import assign_shards, write_shards

pytestmark = pytest.mark.usefixtures("side_by_side")


def assert_contiguous_slots(rows: list[dict]) -> None:
    counts = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


def assert_balanced(rows: list[dict], num_shards: int) -> None:
    sizes = [
        sum(row["size"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert sum(sizes) == sum(row["size"] for row in rows)
    assert max(sizes) <= 1.03 * min(sizes)


def test_shard_manifest_on_sample_data(spark, data_dirs):
    result = queries.shard_manifest(spark, data_dirs["sf0.01"])
    actual = by_id(result)
    shards_by_text = defaultdict(set)
    for doc in sample(data_dirs["sf0.01"]):
        row = actual[doc["doc_id"]]
        content = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
        assert (row["law"], row["grown_shard"]) == ("bytes", None)
        shards_by_text[content].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert_contiguous_slots(list(actual.values()))
    assert_balanced(list(actual.values()), queries.SHARDS)
    assert not count_python_operators(result)


def test_splits_only_oversized_groups_regardless_of_partitioning(spark):
    records = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "1 + id % 13 * (id % 101) AS size",
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 8 = 1 THEN -2 ELSE id END AS family",
    )
    actual, repartitioned = (
        by_id(assign_shards(df, 8, size="size", group="family"))
        for df in (records, records.repartition(3))
    )
    assert actual == repartitioned
    assert_contiguous_slots(list(actual.values()))
    assert_balanced(list(actual.values()), 8)
    assert len({row["shard"] for row in actual.values() if row["family"] == -2}) == 1


@pytest.mark.parametrize("shards", [1, 4, 50])
def test_write_shards_preserves_edge_case_rows_and_columns(spark, tmp_path, shards):
    texts = [*EDGE_CASE_TEXTS, "long " * 300_000, "repeated", "repeated", None]
    docs = documents(spark, texts, doc_id=[*range(len(texts) - 3), 99, 99, None])
    docs = with_conflicting_columns(docs, "size", "_size", "_key", "passed", "slot")
    write_shards(docs, str(tmp_path / "shards"), shards)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_contiguous_slots(written.toArrow().to_pylist())
    assert Counter(written.drop("shard", "slot").collect()) == Counter(
        docs.drop("slot").collect()
    )
