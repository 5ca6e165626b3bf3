"""Train a detector on annotated text and use it to detect or redact PII."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.calibration import fit_logistic, logistic_sql, sigmoid
from tillstar.llm.expressions import (
    sql_literal,
    let,
    quote_identifier,
    prefix_scan,
    unique_column_name,
    text_or_empty,
)
from tillstar.llm.pii.boosting import (
    Split,
    fit_boosted_trees,
    margin_sql,
    predict_margins,
)
from tillstar.llm.pii.candidates import FEATURES, KINDS, find_candidates

# One in HOLDOUT_MODULUS texts is held out of training and used for calibration.
HOLDOUT_MODULUS = 4
# Seeking to a character offset in UTF-8 takes linear time, so text is chunked for redaction.
CHUNK_CHARACTERS = 512

_KIND_NAMES = sql_literal(KINDS, "array<string>")


@dataclass(frozen=True)
class Detector:
    """Boosted trees with probability calibration and a decision threshold for each PII kind."""

    trees: list[Split | float]
    calibration: list[float]
    thresholds: list[float]

    def accepts(self, candidate: str) -> str:
        """Build SQL that checks if a candidate's calibrated probability meets its kind's threshold."""
        probability = logistic_sql(
            self.calibration, [margin_sql(self.trees, f"{candidate}.features")]
        )
        return f"{probability} >= {sql_literal(self.thresholds, 'array<double>')}[{candidate}.kind]"


def fit_detector(
    annotated_df: DataFrame, max_candidates: int = 20_000, miss_cost: float = 2.0
) -> Detector:
    """Fit a detector on ``text`` and all its ground-truth ``spans`` (``kind``, ``start``, ``end``).

    Uses at most ``max_candidates`` candidates, sampled by hash. Each threshold minimizes cost on
    the holdout set, where a false negative costs ``miss_cost`` times as much as a false positive.
    Null ``spans`` are treated as empty.
    """
    is_positive = f"""exists(spans, span ->
        (span.kind = {_KIND_NAMES}[c.kind] AND span.start = c.start AND span.end = c.end))"""
    is_holdout = f"key % {HOLDOUT_MODULUS} = 0"
    sample_df = (
        annotated_df.selectExpr(
            "spans",
            "xxhash64(text) AS key",
            f"explode({find_candidates(text_or_empty('text'))}) AS c",
        )
        .selectExpr(
            "xxhash64(key, c) AS draw",
            f"array(int({is_holdout}), int({is_positive} IS TRUE), c.kind) || c.features",
        )
        .orderBy("draw")
        .limit(max_candidates)
    )
    data = np.array([row[1] for row in sample_df.collect()], int).reshape(
        -1, 3 + len(FEATURES)
    )
    holdout_mask, labels, kinds, features = (
        data[:, 0] == 1,
        data[:, 1],
        data[:, 2],
        data[:, 3:],
    )

    trees = fit_boosted_trees(features[~holdout_mask], labels[~holdout_mask])
    log_odds = predict_margins(trees, features[holdout_mask])
    labels, kinds = labels[holdout_mask], kinds[holdout_mask]
    intercept, slope = calibration = fit_logistic(log_odds, labels, prior=(-1.0, 1.0))
    probabilities = sigmoid(intercept + slope * log_odds)
    thresholds = [
        _min_cost_threshold(
            probabilities[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in range(len(KINDS))
    ]
    return Detector(trees, calibration, thresholds)


def _min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the Bayes-optimal one."""
    bayes_threshold = 1 / (1 + miss_cost)

    def compute_cost(threshold: float) -> tuple[float, float]:
        costs = np.where(probabilities >= threshold, 1 - labels, miss_cost * labels)
        return costs.sum(), abs(threshold - bayes_threshold)

    return min(
        [bayes_threshold, *(step / 20 for step in range(1, 20))], key=compute_cost
    )


def with_personal_data(
    docs_df: DataFrame, detector: Detector, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``personal_data`` with the detected spans, sorted by start, kind and end.

    Each span has ``kind``, ``start`` and ``end`` (code points, end exclusive), and is ``certain``
    if it passed strict validation. Spans may overlap. Null or empty text has no spans. Every row,
    including duplicates, is scanned independently and without truncation.
    """
    span_struct = (
        f"struct({_KIND_NAMES}[span.kind] AS kind, span.start, span.end, span.certain)"
    )
    spans_expr = (
        f"transform({_spans(text_or_empty(text_col), detector)}, span -> {span_struct})"
    )
    return docs_df.withColumn("personal_data", F.expr(spans_expr))


def redact(docs_df: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. All rows and other columns are
    preserved, and null text stays null.
    """
    spans_col = unique_column_name(docs_df, "spans")
    chunk_indices = (
        f"sequence(covered div {CHUNK_CHARACTERS}, until div {CHUNK_CHARACTERS})"
    )
    chunk_text = (
        f"array_join(transform({chunk_indices}, no -> get(chunks, int(no))), '')"
    )
    gap_text = (
        f"substring({chunk_text}, covered % {CHUNK_CHARACTERS} + 1, until - covered)"
    )
    placeholder = (
        f"coalesce('[' || upper({_KIND_NAMES}[get(spans, at).kind]) || ']', '')"
    )
    segment_expr = let(
        f"if(until < covered, '', {gap_text} || {placeholder})",
        until="coalesce(get(spans, at).start, length(body))",
    )
    redacted_expr = let(
        f"array_join(transform(array(0) || reach, (covered, at) -> {segment_expr}), '')",
        body=text_or_empty(text_col),
        spans=spans_col,
        chunks=f"regexp_extract_all(body, '(?s).{{1,{CHUNK_CHARACTERS}}}+', 0)",
        reach=prefix_scan("transform(spans, span -> span.end)", "greatest({}, {})"),
    )
    return (
        docs_df.withColumn(spans_col, F.expr(_spans(text_or_empty(text_col), detector)))
        .withColumn(
            text_col,
            F.expr(
                f"if(size({spans_col}) = 0, {quote_identifier(text_col)}, {redacted_expr})"
            ),
        )
        .drop(spans_col)
    )


def _spans(text_expr: str, detector: Detector) -> str:
    """Build SQL that sorts and deduplicates accepted spans, preferring ``certain`` matches."""
    accepted_expr = f"filter({find_candidates(text_expr)}, c -> c.certain OR {detector.accepts('c')})"
    dedup_key = "struct({0}.start, {0}.kind, {0}.end)".format
    return let(
        f"filter(chosen, (one, at) -> {dedup_key('one')} <> {dedup_key('get(chosen, at + 1)')})",
        chosen=f"sort_array(transform({accepted_expr}, c -> struct(c.start, c.kind, c.end, c.certain)))",
    )
