"""Tests for the CRF tagger against brute-force enumeration, and scores against held-out labels."""

import itertools
import random
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    physical_plan,
    count_python_operators,
    sample,
    with_conflicting_columns,
)
from tillstar.llm import crf, queries, toxicity

pytestmark = pytest.mark.usefixtures("side_by_side")

LABELS_SCHEMA = "doc_id long, toxic int"


def make_synthetic_passages(count: int) -> list[tuple[list[str], list[bool]]]:
    """Generate tagged passages; every other one contains the made-up insult "grobnik zarg"."""
    rng, passages = random.Random(1), []
    for i in range(count):
        tokens = [
            f"{rng.choice(['tree', 'lake', 'hill'])}{rng.randrange(99)}"
            for _ in range(12)
        ]
        position = rng.randrange(12)
        tokens[position:position] = ["grobnik", "zarg"] * (i % 2)
        passages.append((tokens, [token in ("grobnik", "zarg") for token in tokens]))
    return passages


def test_tokens_have_code_point_offsets_and_features_ignore_case_and_position():
    tokens = crf.tokenize(["🙂 Éclair, now", "", "!!", "éclair"])
    assert list(zip(tokens.text_no, tokens.start, tokens.end)) == [
        (0, 0, 1),
        (0, 2, 8),
        (0, 10, 13),
        (3, 0, 6),
    ]
    assert list(tokens.features[:, 1]) == list(tokens.features[:, 3])


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    tagger = crf.SpanTagger(
        rng.normal(size=2**crf.FEATURE_BITS), rng.normal(size=(3, 2))
    )
    texts = ["one two three four five six seven", "", "alone", "and three more"]
    expected = []
    for text in filter(None, texts):
        scores = tagger.weights[crf.tokenize([text]).features].sum(axis=0)
        paths = np.array(list(itertools.product([0, 1], repeat=len(scores))))
        transition_scores = [
            tagger.transitions[[2, *path[:-1]], path].sum() for path in paths
        ]
        weights = np.exp(paths @ scores + transition_scores)
        expected += list(weights @ paths / weights.sum())
    assert tagger.marginals(crf.tokenize(texts)) == pytest.approx(expected)


def test_fit_from_tokens_predicts_toxic_span_offsets(spark):
    passages = [
        *make_synthetic_passages(300),
        (None, None),
        ([], []),
        (["a", None], [None, False]),
    ]
    model = toxicity.fit_from_tokens(
        spark.createDataFrame(passages, "tokens array<string>, tags array<boolean>")
    )
    long_text = "lake1 hill2 " * 100_000
    texts = [
        "🙂 tree1 Grobnik  zarg, lake2 grobnik zarg",
        long_text,
        f"{long_text}grobnik zarg",
    ]
    actual = by_id(toxicity.with_toxicity(documents(spark, texts), model))
    offsets = [
        [(span["start"], span["end"]) for span in actual[i]["toxic_spans"]]
        for i in range(3)
    ]
    assert offsets == [[(8, 21), (29, 41)], [], [(len(long_text), len(long_text) + 12)]]
    assert [actual[i]["score"] >= queries.TOXICITY_THRESHOLD for i in range(3)] == [
        True,
        False,
        True,
    ]


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark):
    model = toxicity.ToxicityModel(crf.fit(make_synthetic_passages(300)))
    docs = documents(spark, [*EDGE_CASE_TEXTS, "grobnik zarg"])
    docs = with_conflicting_columns(docs, "score", "toxic_spans", "_tagged")
    non_toxic = toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)
    assert sorted(non_toxic.collect()) == sorted(docs.collect())[:-1]
    assert count_python_operators(non_toxic) == 1 and "Exchange" not in physical_plan(
        non_toxic
    )
    assert toxicity.with_toxicity(documents(spark, [None, "?"]), model).count() == 2


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1)], [(0, 0), (0, 0), (5, 0)]]
)
def test_scores_are_low_without_positive_labels(spark, labels):
    docs = documents(spark, EDGE_CASE_TEXTS)
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    scored = toxicity.with_toxicity(docs, toxicity.fit_from_documents(docs, labels_df))
    assert all(0 <= row["score"] < 0.1 for row in by_id(scored).values())


@pytest.mark.parametrize("size, least_f1", [("sf0.01", 0.8), ("sf0.1", 0.93)])
def test_holdout_f1_meets_threshold(spark, data_dirs, size, least_f1):
    scores = by_id(queries.toxicity_scores(spark, data_dirs[size]))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores.items()
    )
    label_prediction_pairs = [
        (label["toxic"], scores[label["doc_id"]]["predicted"])
        for label in sample(data_dirs[size], "labels")
        if scores[label["doc_id"]]["held_out"]
    ]
    assert (
        2 * label_prediction_pairs.count((1, 1)) / np.sum(label_prediction_pairs)
        >= least_f1
    )


def test_holdout_labels_do_not_leak_into_training(spark, data_dirs, tmp_path):
    data_dir = data_dirs["sf0.001"]
    flip_expr = f"if({queries.HOLDOUT_FILTER}, 1 - toxic, toxic) AS toxic"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", flip_expr
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    baseline, flipped = (
        queries.train_toxicity_model(spark, docs, path)
        for path in (data_dir, str(tmp_path))
    )
    assert np.array_equal(baseline.tagger.weights, flipped.tagger.weights)
    assert baseline.calibration == pytest.approx(flipped.calibration)
