"""Sample sources to target mixture weights by thresholding a hash of the document id.

If a source's target is 1.4 times its size, every document is included once, and those whose hash
is below a threshold are included again. The threshold comes from a histogram of sizes by hash
bucket: buckets are accumulated until one would exceed the target, and only that bucket is refined.
This avoids sorting documents or grouping them by source, and makes the mix for a smaller budget a
subset of the mix for a larger one. Only built-in functions run on the executors.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.expressions import sql_literal, text_or_empty, split_words
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialize, materialize_with_metrics
from tillstar.operators.running import with_running_columns

HASH_BITS = 60
# Each pass splits the boundary bucket into 2 ** BUCKET_BITS sub-buckets.
BUCKET_BITS = 12

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    weight_col = F.lit(float(default))
    for source, weight in weights.items():
        weight_col = F.when(
            F.col("source").eqNullSafe(source), float(weight)
        ).otherwise(weight_col)
    return lambda sources_df: sources_df.withColumn("weight", weight_col)


def round_robin_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        flagged_df = sources_df.withColumn("unnamed", F.isnull("source"))
        ranked_df = with_running_columns(
            flagged_df, ["unnamed", "source"], sums={"place": "1"}
        )
        weight_expr = f"{sql_literal(weights, 'array<double>')}[int((place - 1) % {len(weights)})]"
        return ranked_df.withColumn("weight", F.expr(weight_expr))

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """Materialized document sizes and sampling ``thresholds`` for each source and budget."""

    sized: DataFrame
    thresholds: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def report(self) -> DataFrame:
        """Return ``copies`` and the sampled size (``taken``) for each document and budget."""
        return self._with_copies(self.sized, self.thresholds).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "budget",
        )

    def apply(self, docs_df: DataFrame, budget: float) -> DataFrame:
        """Emit the planned number of copies of each row for ``budget``, preserving all columns."""
        if budget not in self.budgets:
            raise ValueError(f"the plan is for the budgets {self.budgets}")
        thresholds_df = self.thresholds.filter(F.col("budget") == float(budget))
        hashed_df = docs_df.selectExpr("struct(*) AS row", "source", _hash(self.seed))
        copies_df = self._with_copies(hashed_df, thresholds_df)
        return copies_df.selectExpr("row", "explode(array_repeat(0, copies))").select(
            "row.*"
        )

    @staticmethod
    def _with_copies(df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
        copies = F.expr("int(epochs) + int(hash < threshold)")
        return lookup_join(df, thresholds_df, "source", "inner").withColumn(
            "copies", copies
        )


def plan_mixes(
    docs_df: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float],
    max_epochs: int,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs_df`` (``doc_id``, ``source``) per budget, a multiple of corpus size.

    ``size`` defaults to the word count of ``text``; null sizes count as 0. Each budget is allocated
    to sources by weight, capped at ``max_epochs`` times the source size, and any excess is
    redistributed. Each source's sampled size is within half a document of its target.

    Null is treated as a regular source. Rows with the same id, including null, are sampled
    identically; the hash breaks ties between other rows of equal size. Documents are never
    truncated, regardless of length. Other columns are ignored. Empty input gives an empty plan.
    """
    size = (
        F.expr(f"size({split_words(text_or_empty('text'))})") if size is None else size
    )
    size = F.greatest(size.cast("long"), F.lit(0)).alias("size")
    sizes_df = materialize(
        docs_df.select("doc_id", "source", size, F.expr(_hash(seed)))
    )
    sources_df = materialize(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources_df = materialize(
        weight_fn(sources_df).select("source", "source_size", "weight")
    )

    budgets = tuple(sorted(set(budgets)))
    scales = [
        {"budget": budget, "level": _target_per_weight(sources_df, budget, max_epochs)}
        for budget in budgets
    ]
    scales = sql_literal(scales, "array<struct<budget: double, level: double>>")
    target_expr = (
        f"least(double({max_epochs:d} * source_size), level * weight) AS target"
    )
    targets_df = (
        sources_df.selectExpr("*", f"inline({scales})")
        .selectExpr("source", "budget", "source_size", target_expr)
        .selectExpr(
            "*",
            "bigint(round(target)) div greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS missing",
        )
    )
    partial_epochs_df = _hash_thresholds(sizes_df, targets_df.filter("missing > 0"))
    thresholds_df = lookup_join(
        targets_df.drop("missing"), partial_epochs_df, ["source", "budget"]
    )
    return MixPlan(
        sizes_df, materialize(thresholds_df.fillna({"threshold": 0})), budgets, seed
    )


def _hash(seed: int) -> str:
    return f"shiftrightunsigned(xxhash64({seed:d}, doc_id), {64 - HASH_BITS}) AS hash"


def _target_per_weight(sources_df: DataFrame, budget: float, max_epochs: int) -> float:
    """Compute the target size per unit weight, raising it until no more sources hit their cap."""
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = f"{max_epochs:d} * source_size <= {scale!r}D * weight"
        num_capped, remaining_budget, uncapped_weight = sources_df.selectExpr(
            f"count_if({is_capped})",
            f"{float(budget)!r}D * sum(source_size) - "
            f"{max_epochs:d} * sum(if({is_capped}, source_size, 0))",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return scale
        scale = max(scale, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _hash_thresholds(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find the hash threshold with cumulative size closest to ``missing``, per source and budget."""
    boundary_df = targets_df.selectExpr(
        "source", "budget", "missing", "0L AS low", f"{2**HASH_BITS - 1}L AS high"
    )
    bucket_window = Window.partitionBy("source", "budget").orderBy("low")
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        histogram_df = (
            lookup_join(sizes_df, boundary_df, "source", "inner")
            .filter("hash BETWEEN low AND high")
            .groupBy("source", "budget", "missing", F.shiftright("hash", shift))
            .agg(
                *map(
                    F.expr,
                    ["sum(size) AS held", "min(hash) AS low", "max(hash) AS high"],
                )
            )
        )
        boundary_df, metrics = materialize_with_metrics(
            histogram_df.withColumn(
                "missing", F.expr("missing + held") - F.sum("held").over(bucket_window)
            )
            .filter("missing >= 0 AND missing < held")
            .select("source", "budget", "missing", "held", "low", "high"),
            divisible="count_if(low < high)",
        )
        if not metrics["divisible"]:
            break
    return boundary_df.selectExpr(
        "source", "budget", "low + int(2 * missing >= held) AS threshold"
    )
