"""Tests for source mixing: water-filling targets and hash-based sampling thresholds."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    by_id,
    documents,
    count_python_operators,
    sample,
    with_conflicting_columns,
    words,
)
from tillstar.llm import mixing, queries

pytestmark = pytest.mark.usefixtures("side_by_side")


def expected_targets(sizes: dict, budget: float = 1.5) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, itertools.cycle([5, 2, 1]))), {}
    while weights:
        level = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if level * weight > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        targets |= {source: 2 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
    return targets


def assert_valid_mix(docs: list[dict], report: dict) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc in docs:
        size = len(words(doc["text"]))
        row = report[doc["doc_id"]]
        assert (
            row["size"] == size
            and row["taken"] in (0, size, 2 * size)
            and row["copies"] <= 2
        )
        sizes[doc["source"]] += size
        sampled_sizes[doc["source"]] += row["taken"]
        max_doc_sizes[doc["source"]] = max(max_doc_sizes[doc["source"]], size)
    targets = expected_targets(sizes)
    for doc in docs:
        source, row = doc["source"], report[doc["doc_id"]]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert (
            abs(sampled_sizes[source] - targets[source])
            <= max_doc_sizes[source] / 2 + 0.5
        )


def test_sample_data_mix_meets_targets(spark, data_dirs):
    result = queries.source_mix(spark, data_dirs["sf0.01"])
    assert_valid_mix(sample(data_dirs["sf0.01"]), by_id(result))
    assert not count_python_operators(result)


def test_edge_case_sources_and_texts(spark):
    rng = random.Random(1)
    sources = [
        rng.choice([None, "", "Z", "a", "é", "\uffff", "🙂"]) for _ in range(200)
    ]
    texts = [rng.choice([None, "", "tie", "w " * rng.randrange(50)]) for _ in sources]
    docs = documents(
        spark, [*texts, None, "w " * 300_000], source=[*sources, "mute", "a"]
    )
    report = by_id(
        queries.build_mix_plan(
            with_conflicting_columns(docs, "size", "hash", "target")
        ).report()
    )
    assert_valid_mix(list(by_id(docs).values()), report)


def test_skewed_sources_meet_targets_and_samples_are_nested_across_budgets(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "string(id % 20 = 0) AS source"
    )
    weight_fn = mixing.weights_by_name({"false": 3}, default=0.1)
    mix = mixing.plan_mixes(
        docs, weight_fn, [0.2, 0.7, 1.3], 2, size=F.expr("doc_id % 7")
    )
    totals = (
        mix.report()
        .groupBy("budget", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert len(totals) == 6 and all(
        abs(row.taken - row.target) <= 3.5 for row in totals
    )
    copies_expr = "sort_array(collect_list(struct(budget, copies))).copies AS copies"
    copies_by_budget = mix.report().groupBy("doc_id").agg(F.expr(copies_expr))
    assert copies_by_budget.filter("copies <> sort_array(copies)").isEmpty()


def test_applied_mix_matches_report_regardless_of_partitioning(spark):
    ids = [*range(40), 7, None]
    docs = documents(
        spark, ["a b c"] * 42, doc_id=ids, source=["x", "y"] * 20 + ["y", "x"]
    )
    docs = with_conflicting_columns(docs, "hash", "copies", "threshold")
    mixed = queries.build_mix_plan(docs.repartition(5)).apply(docs, queries.MIX_BUDGET)
    report = queries.build_mix_plan(docs).report().collect()
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(
        row.doc_id for row in report for _ in range(row.copies)
    )


def test_oversized_budget_is_capped_at_max_epochs_and_skips_zero_weight_sources(spark):
    docs = documents(spark, ["a b", "c", "d"], source=["x", None, "unwanted"])
    mix = mixing.plan_mixes(
        docs, mixing.weights_by_name({"x": 1, None: 9}), [50], max_epochs=3
    )
    assert [row.copies for row in sorted(mix.report().collect())] == [3, 3, 0]
