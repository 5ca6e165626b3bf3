"""Tests for PII detection and redaction.

Rule-based (``certain``) spans are checked against reference regexes, and model predictions
against held-out examples. Every address and number in this file is synthetic test data.
"""

import hashlib
import random
import re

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
from tillstar.llm import pii, queries
from tillstar.llm.pii import boosting

pytestmark = pytest.mark.usefixtures("side_by_side")

CERTAIN_ONLY_DETECTOR = pii.Detector(
    trees=[-9.0], calibration=[0.0, 1.0], thresholds=[0.5] * 4
)
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = list(map(int, re.findall("[0-9]", value)))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def certain_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_based_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"  ..--+@()aé🙂\n019",
        "x@y.z",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "+49 30 12345",
    ]
    fragments += ["256", "000000000007", "99999999999999999999"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    docs = documents(spark, [*EDGE_CASE_TEXTS, "a@b.c+d@e.f@g.h", *texts])
    docs = with_conflicting_columns(
        docs, "personal_data", "body", "c", "g", "value", "digits"
    )
    for row in by_id(pii.with_personal_data(docs, CERTAIN_ONLY_DETECTOR)).values():
        actual = [tuple(span.values()) for span in row["personal_data"]]
        assert actual == [(*span, True) for span in certain_spans(row["text"])]


def test_redaction_handles_long_runs_and_many_spans(spark):
    texts = [
        "a" * 500_000 + "@",
        "1 " * 200_000,
        "7" * 500_000,
        "a@" + "b." * 100_000 + "c",
    ]
    docs = documents(spark, [*texts, "é x@y.z, " * 10_000])
    redacted = [
        row.text for row in sorted(pii.redact(docs, CERTAIN_ONLY_DETECTOR).collect())
    ]
    assert redacted == [*texts[:3], "[EMAIL]", "é [EMAIL], " * 10_000]


def test_boosted_trees_learn_feature_interaction_and_sql_margins_match(spark):
    features = np.random.default_rng(1).integers(10, size=(600, 3))
    labels = (features[:, 0] > 2) != (features[:, 1] > 6)
    trees = boosting.fit_boosted_trees(features[:400], labels[:400])
    margins = boosting.predict_margins(trees, features[400:])
    assert list(margins > 0) == list(labels[400:])
    features_df = spark.createDataFrame(
        [(row,) for row in features[400:].tolist()], "f array<int>"
    )
    sql_margins = features_df.selectExpr(boosting.margin_sql(trees, "f")).collect()
    assert [margin for (margin,) in sql_margins] == pytest.approx(margins)


def test_precision_and_recall_on_held_out_examples(spark):
    held_out = pii.made_up_examples(spark, 1500, seed=1)
    predictions = pii.with_personal_data(
        held_out, queries.train_pii_detector(spark)
    ).collect()
    recalled = [
        span in [s[:3] for s in row.personal_data]
        for row in predictions
        for span in row.spans
    ]
    correct = [
        s[:3] in row.spans
        for row in predictions
        for s in row.personal_data
        if not s.certain
    ]
    assert np.mean(recalled) >= 0.95 and np.mean(correct) >= 0.95 and len(correct) > 500


def test_redaction_uses_format_and_context(spark):
    expected = {
        None: None,
        "": "",
        "🙂 write to jo [at] example [dot] org.": "🙂 write to [EMAIL].",
        "from andré.b@example.org today": "from [EMAIL] today",
        "Call 212-555-0187 now": "Call [PHONE] now",
        "host 2001:db8::8a2e:37 is down": "host [IP] is down",
        "4111111111111111 5555555555554444": "[CARD] [CARD]",
        "+1 (212) 555-0187 4111111111111111 10.0.0.1": "[PHONE] [CARD] [IP]",
        "x@10.0.0.1 and +1 (212) 555-0187": "[EMAIL] and [PHONE]",
    }
    non_pii = [
        "Invoice 212-555-0187 paid",
        "at 12:30:45 on 2024-01-15, version 2.0",
        "1 234 567",
    ]
    expected |= {text: text for text in [*non_pii, "look at this dot there"]}
    docs = with_conflicting_columns(
        documents(spark, expected), "_spans", "spans", "chunks"
    )
    redacted = pii.redact(docs, queries.train_pii_detector(spark))
    assert redacted.columns == docs.columns
    assert [row.text for row in sorted(redacted.collect())] == list(expected.values())


def test_only_rule_based_spans_are_redacted_without_training_data(spark):
    detector = pii.fit_detector(pii.made_up_examples(spark, 0))
    docs = documents(spark, ["x@y.z or (212) 555-0187"])
    assert pii.redact(docs, detector).first().text == "[EMAIL] or (212) 555-0187"


def test_sample_spans_match_reference_without_shuffle_or_python_udfs(spark, data_dirs):
    result = queries.personal_data_spans(spark, data_dirs["sf0.01"])
    actual = by_id(result)
    for doc in sample(data_dirs["sf0.01"]):
        row, spans = actual[doc["doc_id"]], certain_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in PATTERNS
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert re.search("[0-9@]", doc["text"]) or not row["spans"]
    assert not count_python_operators(result) and "Exchange" not in physical_plan(
        result
    )
