"""End-to-end tests for the corpus pipeline and queries, including edge cases and empty tables."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_same
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    sample,
    with_conflicting_columns,
    words,
)
from tillstar.llm import queries, stages
from tillstar.sources.tables import StoredTable

pytestmark = pytest.mark.usefixtures("side_by_side")


def copy_with_empty_tables(data_dir: str, output_dir: Path, *tables: str) -> str:
    for table in tables:
        schema = pq.read_schema(f"{data_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{table}.parquet")
    return str(output_dir)


def test_each_stage_consumes_previous_stage_output(spark, data_dirs, tmp_path):
    data_dir = data_dirs["sf0.01"]
    tokens = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    *stage_outputs, _ = (
        StoredTable(spark, path).read() for path in sorted(tmp_path.iterdir())
    )
    assert all(df.columns == list(sample(data_dir)[0]) for df in stage_outputs)
    non_toxic, deduplicated, redacted = map(by_id, stage_outputs[:3])

    scores = by_id(queries.toxicity_scores(spark, data_dir))
    assert (
        non_toxic.keys()
        == {doc_id for doc_id, row in scores.items() if not row["predicted"]}
        < set(scores)
    )

    assert deduplicated.keys() < non_toxic.keys()
    assert (
        len({doc["text"] for doc in deduplicated.values()})
        == len(deduplicated)
        > 0.85 * len(non_toxic)
    )

    assert redacted.keys() == deduplicated.keys()
    assert any("[EMAIL]" in doc["text"] for doc in redacted.values())
    for doc_id, doc in redacted.items():
        assert "@" not in doc["text"] and doc["n_chars"] == len(doc["text"])
        assert doc == deduplicated[doc_id] or re.search(
            "[0-9@]", deduplicated[doc_id]["text"]
        )

    mixed = stage_outputs[3].collect()
    total_words = sum(len(words(doc["text"])) for doc in redacted.values())
    assert sum(len(words(doc.text)) for doc in mixed) == pytest.approx(
        1.5 * total_words, rel=0.02
    )
    assert_same(tokens.select("doc_id"), [(doc.doc_id,) for doc in mixed])


def test_drops_toxic_and_keeps_non_toxic_documents(spark, data_dirs):
    data_dir = data_dirs["sf0.1"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    non_toxic = by_id(stages.drop_toxic(spark, docs, data_dir).select("doc_id"))
    confusion = Counter(
        (row["toxic"], row["doc_id"] in non_toxic) for row in sample(data_dir, "labels")
    )
    assert (
        confusion[0, False] <= 0.01 * confusion[0, True]
        and confusion[1, True] <= 0.1 * confusion[1, False]
    )


def test_edge_case_rows_and_conflicting_columns(spark, data_dirs, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "many words " * 100_000,
        "repeated row",
        "repeated row",
        "no id",
    ]
    ids = [*range(len(texts) - 3), 99, 99, None]
    sources = [None if i % 2 else "web" for i in range(len(texts))]
    docs = documents(spark, texts, doc_id=ids, source=sources, n_chars=ids)
    docs = with_conflicting_columns(
        docs, "score", "toxic", "fingerprint", "size", "_original"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(
        spark, copy_with_empty_tables(data_dirs["sf0.001"], tmp_path, "labels")
    )
    copies = Counter(row.doc_id for row in result.select("doc_id").collect())
    assert (
        max(copies.values()) == 2
        and copies[None] == 2
        and not {1, 2, 3, 6} & copies.keys()
    )


def test_rerun_resumes_after_last_completed_stage(spark, data_dirs, tmp_path):
    calls = []

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.filter("doc_id < 5")

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        if calls.count("second") == 1:
            raise InterruptedError
        return docs

    args = (
        spark,
        data_dirs["sf0.001"],
        [("first", first_stage), ("second", second_stage)],
        str(tmp_path),
    )
    with pytest.raises(InterruptedError):
        stages.run_stages(*args)
    assert stages.run_stages(*args).count() == 5 and calls == [
        "first",
        "second",
        "second",
    ]


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.encoding_digests,
        queries.source_mix,
        queries.near_duplicate_texts,
        queries.document_token_counts,
        queries.near_duplicate_embeddings,
        queries.shard_manifest,
        queries.personal_data_spans,
        queries.quality_verdicts,
    ],
)
def test_empty_input_returns_no_rows(spark, data_dirs, tmp_path, query):
    data_dir = copy_with_empty_tables(
        data_dirs["sf0.001"], tmp_path, "documents", "labels", "embeddings"
    )
    assert query(spark, data_dir).collect() == []
