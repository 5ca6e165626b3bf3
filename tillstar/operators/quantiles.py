"""Exact quantiles for groups of any size, computed from a cumulative histogram."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialize
from tillstar.operators.running import with_running_columns


def exact_quantiles(
    rows: DataFrame, column: str, by: str, probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Return each group's ``count`` and one quantile column per named probability.

    A quantile is the smallest value whose cumulative proportion of rows reaches the probability.
    Unlike ``percentile``, this neither buffers a group in memory nor casts decimals to doubles.
    Values must not be null.
    """
    histogram = materialize(rows.groupBy(by, column).agg(F.count("*").alias("_equal")))
    sizes = histogram.groupBy(by).agg(F.sum("_equal").alias("count"))
    cumulative = with_running_columns(
        histogram, [column], partition_by=[by], sums={"_at_most": "_equal"}
    )
    quantiles = []
    for name, probability in probabilities.items():
        meets_threshold = (
            f"{probability.denominator} * _at_most >= {probability.numerator} * count"
        )
        quantiles.append(
            F.expr(f"min(if({meets_threshold}, {column}, NULL)) AS {name}")
        )
    return lookup_join(cumulative, sizes, by).groupBy(by, "count").agg(*quantiles)
