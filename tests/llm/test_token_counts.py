"""Tests that prefix token counts match encoding each prefix with ``sentencepiece``."""

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    physical_plan,
    random_texts,
    count_python_operators,
    sample,
    with_conflicting_columns,
)
from tillstar.llm import queries, token_counts
from tillstar.llm.tasks import read_tokenizer

pytestmark = pytest.mark.usefixtures("side_by_side")

MODEL = queries.COUNTING_TOKENIZER


def reference_token_counts(texts: list[str]) -> list[int]:
    tokenizer = SentencePieceProcessor(model_proto=read_tokenizer(MODEL))
    return list(map(len, tokenizer.encode(texts, num_threads=1)))


def test_prefix_counts_match_sentencepiece(spark, data_dirs):
    sample_texts = [doc["text"][:200] for doc in sample(data_dirs["sf0.001"])[:40]]
    texts = [
        text and text[:400]
        for text in (*EDGE_CASE_TEXTS, *random_texts(1500), *sample_texts)
    ]
    docs = with_conflicting_columns(
        documents(spark, texts).coalesce(1), "prefix_tokens"
    )
    actual = by_id(token_counts.with_prefix_counts(docs, MODEL))
    prefixes = [
        (text or "")[:end] for text in texts for end in range(len(text or "") + 1)
    ]
    counts = [
        count
        for doc_id in range(len(texts))
        for count in actual[doc_id]["prefix_tokens"]
    ]
    assert counts == reference_token_counts(prefixes)


def test_counts_tokens_in_very_long_texts_and_words(spark):
    texts = ["some words, " * 100_000, "ab" * 100_000, " " * 50_000]
    counts_df = token_counts.with_prefix_counts(documents(spark, texts), MODEL)
    totals = counts_df.select("doc_id", token_counts.total_tokens())
    assert [total for _, total in sorted(totals.collect())] == reference_token_counts(
        texts
    )


def test_truncation_finds_longest_prefix_with_non_monotonic_counts(spark):
    text = "The international understanding of 𓀀 information"
    counts = reference_token_counts([text[:end] for end in range(len(text) + 1)])
    assert counts != sorted(counts)
    budgets = range(counts[-1] + 2)
    docs = with_conflicting_columns(documents(spark, [text, None]), "counts", "tokens")
    counts_df = token_counts.with_prefix_counts(docs, MODEL).orderBy("doc_id")
    truncated_row, null_row = counts_df.select(
        *map(token_counts.truncated, budgets)
    ).collect()
    ends = [
        max(end for end, count in enumerate(counts) if count <= budget)
        for budget in budgets
    ]
    assert list(truncated_row) == [text[:end] for end in ends]
    assert set(null_row) == {None}


def test_document_token_counts_on_sample_data(spark, data_dirs):
    result = queries.document_token_counts(spark, data_dirs["sf0.01"])
    actual = by_id(result)
    docs = sample(data_dirs["sf0.01"])
    for doc, count in zip(docs, reference_token_counts([doc["text"] for doc in docs])):
        expected = [doc["doc_id"], len(doc["text"].encode()), count, count > 4096]
        assert list(actual[doc["doc_id"]].values())[:4] == expected
    assert count_python_operators(result) == 1 and "Exchange" not in physical_plan(
        result
    )
