"""Tests for quality metrics, rule boundaries and filter accuracy on labelled data."""

from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    physical_plan,
    count_python_operators,
    sample,
    with_conflicting_columns,
    words,
)
from tillstar.llm import queries
from tillstar.llm.quality_rules import Rule, drop_low_quality, with_quality

pytestmark = pytest.mark.usefixtures("side_by_side")


def expected_metrics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def make_prose(count: int, start: int = 0) -> str:
    return " ".join(f"word{i}" if i % 4 else "the" for i in range(start, start + count))


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e",
        "l\n \n \nl\nl\r\n#<l>",
    ]
    texts += [
        "ab c d e f | a bc d e f",
        f"{make_prose(100_000)} {make_prose(9)}",
        "same " * 100_000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "words", "m", "n_words", "_assessment"
    )
    for row in by_id(with_quality(docs)).values():
        assert row.items() >= expected_metrics(row["text"]).items()


def test_rule_boundaries(spark):
    repeated_ngram = "p q r s t"
    cases = {
        None: ["length"],
        make_prose(9): ["length"],
        make_prose(10): [],
        f"{repeated_ngram} {make_prose(40)} {repeated_ngram}": [],
        f"{repeated_ngram} {make_prose(39)} {repeated_ngram}": ["repetition"],
        f"{make_prose(10)}##": [],
        f"{make_prose(10)}###": ["symbols"],
        " ".join("abcdefghij"): ["word_length"],
        make_prose(20).upper(): ["capitals"],
        make_prose(49).replace("the", "thy"): [],
        make_prose(50).replace("the", "thy"): ["stop_words"],
        f"menu\n{make_prose(9)}\nmenu\nmenu\nend": [],
        f"menu\n{make_prose(9)}\nmenu\nmenu": ["duplicate_lines"],
        "\n".join(f" - {make_prose(9, 9 * i)}" for i in range(6)): ["bullet_lines"],
        "\n".join(f"{make_prose(9, 9 * i)}...\r" for i in range(6)): ["ellipsis_lines"],
    }
    actual = with_quality(documents(spark, cases)).collect()
    assert {row.text: row.failed_rules for row in actual} == cases
    assert all(row.kept == (not row.failed_rules) for row in actual)


def test_custom_rules_filter_rows_and_preserve_columns(spark):
    docs = documents(spark, ["a", "a b", "a b", None], doc_id=[1, 2, 2, None])
    docs = with_conflicting_columns(docs, "kept", "body")
    filtered = drop_low_quality(docs, [Rule("pair", "n_words", at_least=2)])
    assert filtered.collect() == docs.collect()[1:3]
    assert drop_low_quality(docs, []).count() == 4


def test_sample_results_match_labels_without_shuffle_or_python_udfs(spark, data_dirs):
    result = queries.quality_verdicts(spark, data_dirs["sf0.01"])
    actual = by_id(result)
    for doc in sample(data_dirs["sf0.01"]):
        expected = expected_metrics(doc["text"])
        too_repetitive = 100 * expected["n_repeat_words"] > 20 * expected["n_words"]
        expected["base_failed"] = expected["n_words"] < 10 or too_repetitive
        assert actual[doc["doc_id"]].items() >= expected.items()
    confusion = Counter(
        (label["quality"], actual[label["doc_id"]]["kept"])
        for label in sample(data_dirs["sf0.01"], "labels")
        if not actual[label["doc_id"]]["base_failed"]
    )
    assert confusion[1, False] <= 0.02 * confusion[1, True]
    assert confusion[0, True] <= 0.25 * confusion[0, False]
    assert not count_python_operators(result) and not {"Exchange", "Generate"} & set(
        physical_plan(result).split()
    )
