"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on labelled tokens. When only document labels exist, token labels are derived by
weak supervision: a *cue* is a word or stem far more frequent in toxic documents than in clean ones,
and cues in toxic documents are labelled toxic. At inference, forward-backward computes each token's
marginal probability of being toxic. Consecutive high-probability tokens form the toxic spans, and
the aggregated marginals, calibrated on the document labels, give the score. Scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm import crf
from tillstar.llm.calibration import fit_logistic, logistic_sql
from tillstar.llm.expressions import (
    let,
    quote_identifier,
    unique_column_name,
    text_or_empty,
    deterministic_uniform,
)
from tillstar.llm.tasks import to_list_array, map_slices, cache_per_worker
from tillstar.operators.lineage import materialize, materialize_with_metrics

# A cue's odds of being in a toxic document must exceed CUE_ODDS times the baseline odds, with a
# z-score of at least CUE_SIGMAS.
CUE_ODDS = 5
CUE_SIGMAS = 3
# Shingle size in tokens. Documents with the same MinHash are treated as near-duplicates.
FAMILY_SHINGLE = 4
# Training passages: maximum tokens, maximum token length, and sampling weight of those with a cue.
PASSAGE_TOKENS = 16
TOKEN_CHARACTERS = 64
CUE_PASSAGE_WEIGHT = 30
# Minimum marginal probability for a token to be part of a toxic span.
SPAN_PROBABILITY = 0.5

# ``mass`` sums the squared marginals, so low probabilities don't accumulate over a long text.
_TAGGED_SCHEMA = "tokens long, mass double, spans array<struct<start: int, end: int, probability: double>>"
# The length feature is scaled down, so it offsets toxic tokens only if the labels strongly support it.
_FEATURE_EXPRS = ("log1p({}.mass)", "log1p({}.tokens / 1000) / 3")
# Calibration prior: no toxic tokens scores 0.05, and two tokens with probability 1 score 0.8.
_PRIOR_WEIGHTS = (-3.0, 4.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic weights that map its marginals to a document score."""

    tagger: crf.SpanTagger
    calibration: tuple[float, ...] = _PRIOR_WEIGHTS


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` (0 to 1) and ``toxic_spans`` columns.

    A span has ``start`` and ``end`` (code points, end exclusive) and its maximum token
    ``probability``. Rows are scored independently and without truncation, so identical texts get
    the same score and empty input gives empty output. Null text is treated as empty, which has no
    spans and scores low.
    """
    tagged_col = unique_column_name(docs, "tagged")
    score = logistic_sql(
        model.calibration, [expr.format(tagged_col) for expr in _FEATURE_EXPRS]
    )
    return (
        docs.withColumn(
            tagged_col,
            _tag_spans(docs.sparkSession, model.tagger, text_or_empty(text_col)),
        )
        .withColumns(
            {"score": F.expr(score), "toxic_spans": F.col(f"{tagged_col}.spans")}
        )
        .drop(tagged_col)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    wrapped = docs.selectExpr(
        "struct(*) AS row", f"{quote_identifier(text_col)} AS text"
    )
    return (
        with_toxicity(wrapped, model).filter(F.col("score") < threshold).select("row.*")
    )


def _tag_spans(spark: SparkSession, tagger: crf.SpanTagger, text_expr: str) -> Column:
    get_tagger = cache_per_worker(
        spark, crf.SpanTagger, tagger.weights, tagger.transitions
    )

    def tag_batch(texts: pa.Array) -> pa.Array:
        tokens = crf.tokenize(texts.to_pylist())
        marginals = get_tagger().marginals(tokens)
        in_span = marginals >= SPAN_PROBABILITY
        continues_span = in_span & np.roll(in_span, 1) & ~tokens.is_first
        is_start = in_span & ~continues_span
        is_end = in_span & ~np.roll(continues_span, -1)
        spans = pa.StructArray.from_arrays(
            [
                tokens.start[is_start].astype(np.int32),
                tokens.end[is_end].astype(np.int32),
                np.maximum.reduceat(marginals, np.flatnonzero(is_start)),
            ],
            ["start", "end", "probability"],
        )
        return pa.StructArray.from_arrays(
            [
                np.bincount(tokens.text_no, minlength=len(texts)),
                np.bincount(tokens.text_no, marginals**2, len(texts)).astype(float),
                to_list_array(
                    spans, np.bincount(tokens.text_no[is_start], minlength=len(texts))
                ),
            ],
            ["tokens", "mass", "spans"],
        )

    return map_slices(tag_batch, F.expr(text_expr), _TAGGED_SCHEMA)


def fit_from_tokens(labelled: DataFrame, max_passages: int = 20_000) -> ToxicityModel:
    """Fit on ``tokens`` (an array of strings) and their ``tags`` (an array of booleans).

    Rows are split into passages of ``PASSAGE_TOKENS`` tokens. Training uses a hash-based sample of
    at most ``max_passages`` distinct passages, oversampling those with a toxic token. An optional
    ``suspect`` array marks the tokens to oversample instead. Null tags are treated as false.
    """
    suspect_col = "suspect" if "suspect" in labelled.columns else "tags"
    positions = f"sequence(start, least(start + {PASSAGE_TOKENS}, size(tokens)) - 1)"
    is_suspect = f"exists({positions}, at -> get({suspect_col}, at))"
    passage = f"""struct(
        transform({positions}, at -> left(nvl(tokens[at], ''), {TOKEN_CHARACTERS})) AS tokens,
        transform({positions}, at -> get(tags, at) IS TRUE) AS tags,
        if({is_suspect}, {CUE_PASSAGE_WEIGHT}, 1) AS weight)"""
    starts = f"sequence(0, size(tokens) - 1, {PASSAGE_TOKENS})"
    passages, metrics = materialize_with_metrics(
        labelled.filter("size(tokens) > 0").selectExpr(
            f"inline(transform({starts}, start -> {passage}))"
        ),
        weight="nvl(sum(weight), 1)",
    )
    sampled = (
        passages.withColumn(
            "draw", F.expr(f"{deterministic_uniform('tokens', 'tags')} / weight")
        )
        .filter(F.col("draw") < 2 * max_passages / metrics["weight"])
        .distinct()
        .orderBy("draw")
        .limit(max_passages)
        .selectExpr("xxhash64(tags, tokens) AS shuffled", "tokens", "tags")
    )
    return ToxicityModel(
        crf.fit([(tokens, tags) for _, tokens, tags in sorted(sampled.collect())])
    )


def fit_from_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_cues: int = 5_000,
    max_passages: int = 20_000,
) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The limits apply only to training. They cap the labelled documents (sampled by id hash), the
    cues (most frequent first) and the passages used by ``fit_from_tokens``. Null ids and labels are
    ignored, and a document with conflicting labels is toxic. With no labels, every text scores low.
    """
    examples = materialize(_sample_training_examples(docs, labels, max_documents))
    cues = ", ".join(f"'{cue}'" for cue in ["", *_select_cue_stems(examples, max_cues)])
    cue_mask = f"transform(tokens, token -> exists({_token_stems_sql('token')}, stem -> stem IN ({cues})))"
    passages = examples.withColumn("suspect", F.expr(cue_mask))
    passages = passages.withColumn(
        "tags", F.expr("transform(suspect, cue -> cue AND toxic)")
    )
    tagger = fit_from_tokens(passages, max_passages).tagger

    tagged = examples.withColumn(
        "t", _tag_spans(docs.sparkSession, tagger, "array_join(tokens, ' ')")
    )
    samples = tagged.selectExpr(
        "int(toxic)", *(expr.format("t") for expr in _FEATURE_EXPRS)
    ).collect()
    samples = np.array(sorted(samples), float).reshape(-1, len(_PRIOR_WEIGHTS))
    return ToxicityModel(
        tagger, tuple(fit_logistic(samples[:, 1:], samples[:, 0], _PRIOR_WEIGHTS))
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``tokens`` and ``toxic`` for a sample of documents, with near-duplicates removed.

    Without deduplication, every rare word in a heavily duplicated toxic document would become a cue.
    """
    sampled_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("bool_or(boolean(toxic)) AS toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    token_pattern = f"{crf.TOKEN_CHARACTER}{{1,{TOKEN_CHARACTERS}}}"
    shingle = ", ".join(
        f"get(words, at + {offset})" for offset in range(FAMILY_SHINGLE)
    )
    minhash = let(
        f"array_min(transform(words, (_, at) -> xxhash64({shingle})))", words="tokens"
    )
    dedup_window = Window.partitionBy("family", "toxic").orderBy(
        "doc_id", F.xxhash64("tokens")
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn(
            "tokens",
            F.expr(f"regexp_extract_all(lower(nvl(text, '')), r'{token_pattern}', 0)"),
        )
        .withColumn("family", F.expr(minhash))
        .withColumn("copy_no", F.row_number().over(dedup_window))
        .filter("copy_no = 1")
        .select("tokens", "toxic")
    )


def _token_stems_sql(token: str) -> str:
    """Build SQL for a token's prefixes and the full token, which is marked by a trailing dot."""
    prefixes = "".join(f"left({token}, {length}), " for length in crf.PREFIX_LENGTHS)
    return f"array({prefixes}{token} || '.')"


def _select_cue_stems(examples: DataFrame, max_cues: int) -> list[str]:
    """Return the stems that pass a score test, counting each distinct word once per document."""
    token_counts, metrics = materialize_with_metrics(
        examples.selectExpr("explode(array_distinct(tokens)) AS token", "toxic")
        .groupBy("token")
        .agg(F.count_if("toxic").alias("toxic"), F.count("*").alias("uses")),
        toxic="nvl(sum(toxic), 0)",
        clean="nvl(sum(uses - toxic), 0)",
    )
    min_odds = CUE_ODDS * (metrics["toxic"] + 1) / (metrics["clean"] + 1)
    min_rate = f"{min_odds / (1 + min_odds)!r}D"
    stems = (
        token_counts.withColumn(
            "stem", F.expr(f"explode(array_distinct({_token_stems_sql('token')}))")
        )
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
        .filter(
            f"toxic - uses * {min_rate} >= {CUE_SIGMAS} * sqrt(uses * {min_rate} * (1 - {min_rate}))"
        )
    )
    return [
        row.stem
        for row in stems.orderBy(F.desc("toxic"), "stem").limit(max_cues).collect()
    ]
