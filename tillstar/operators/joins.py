"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target rows per tile. For each join key, a task joins one pair of tiles at a time.
TILE_SIZE = 256


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup`` table with few rows per key.

    The join is null-safe and has no broadcast hint: adaptive query execution (AQE) broadcasts
    ``lookup`` if it is small, and otherwise splits the skewed partitions of ``rows``. AQE can only
    split a join when both sides come directly from a shuffle, which is not true of a table just
    grouped by the join key. The null-safe comparison forces a separate shuffle on each side.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_matched_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def filter_by_ids(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the lines whose ``id_item`` is in the small ``ids`` table.

    The ID range is pushed down to the scan, so files outside it are skipped.
    """
    min_id, max_id = ids.agg(F.min("id_item"), F.max("id_item")).first()
    return lines.filter(F.col("id_item").between(min_id, max_id)).join(
        ids, "id_item", "left_semi"
    )


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count before a fan-out, so AQE does not coalesce small partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a salted many-to-many inner join on non-null keys.

    AQE detects skew by input size, so it leaves a few thousand rows that produce millions in one
    task. This join hashes each key's rows into tiles on both sides and distributes the tile pairs
    across tasks. Both inputs are read twice.
    """
    tagged_keys = left.selectExpr(*on, "1 AS _left", "0 AS _right").union(
        right.selectExpr(*on, "0", "1")
    )
    tile_counts = (
        f"int(sum({side}) div {TILE_SIZE} + 1) AS {side}"
        for side in ("_left", "_right")
    )
    hot_keys = (
        tagged_keys.groupBy(*on)
        .agg(*map(F.expr, tile_counts))
        .filter("_left > 1 OR _right > 1")
    )

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        tile = F.pmod(F.hash(*rows.columns), F.expr(f"coalesce({side}, 1)"))
        other_tiles = F.expr(f"explode(sequence(0, coalesce({other_side}, 1) - 1))")
        salted = (
            lookup_join(rows, hot_keys, on)
            .withColumn(side, tile)
            .withColumn(other_side, other_tiles)
        )
        return repartition_for_fanout(salted, *on, "_left", "_right")

    left = assign_tiles(left, "_left", "_right")
    right = assign_tiles(right, "_right", "_left")
    return left.join(right, [*on, "_left", "_right"]).drop("_left", "_right")
