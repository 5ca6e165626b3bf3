"""Running sums and previous non-null values over ordered groups of any size.

A window function sends each group to one task, which fails for a global window or a hot key such
as a customer code on a third of all lines. This module range-partitions the rows into slices of
roughly equal size and runs the window within each slice. Carryover from earlier slices comes from
a summary with at most two rows per slice. Groups too small to fill a slice are not split.

A row's slice is a pure function of its key, so task retries are deterministic.
Slice boundaries only affect load balancing, never the result.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join

ROWS_PER_SLICE = 4_000_000
# Group slices are hash-partitioned, so the load is balanced only if each task gets several.
GROUP_SLICES_PER_TASK = 4
# Keys sampled per slice, reduced when the total would exceed ``SAMPLE_SIZE_BUDGET``.
SAMPLES_PER_SLICE = 200
MIN_SAMPLES_PER_SLICE = 8
SAMPLE_SIZE_BUDGET = 1_000_000
# Broadcast the summary for up to this many slices (trillions of rows); otherwise omit the hint.
MAX_BROADCAST_SLICES = 2**20


def with_running_columns(
    rows: DataFrame,
    order_by: Sequence[str],
    *,
    partition_by: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add running columns within each ``partition_by`` group, or over the whole table.

    ``order_by`` sorts ascending with nulls first and must have no ties. ``sums`` maps each new
    column to a SQL expression summed up to and including the current row; ``1`` gives row numbers.
    ``previous`` maps each new column to a SQL expression and takes its last preceding non-null value.

    Keys are counted and sampled eagerly, and large groups are later read twice. Pass a scan or a
    materialized result, or set ``sample_from`` to a cheaper table with a similar key distribution.
    Without ``partition_by``, the output partitions are in global sort order.
    """
    sums, previous = dict(sums or {}), dict(previous or {})
    group_keys = list(partition_by)
    keys = [*partition_by, *order_by]
    bounds = _sample_slice_boundaries(
        (rows if sample_from is None else sample_from).select(*keys), group_keys
    )
    is_split = _group_hash(group_keys).isin(
        sorted({bound.group_hash for bound in bounds})
    )
    sliced = _with_slice(
        rows.withColumn("_divided", is_split), keys, [bound.key for bound in bounds]
    )
    partitioned = (
        sliced if group_keys else sliced.repartitionById(len(bounds) + 1, "_slice")
    )

    window = Window.partitionBy("_slice", *group_keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    result = partitioned.withColumns(
        {
            name: F.zeroifnull(F.sum(F.expr(sql)).over(running_window))
            for name, sql in sums.items()
        }
        | {
            name: F.last(F.expr(sql), True).over(preceding_window)
            for name, sql in previous.items()
        }
    )
    if bounds:
        carryover = _compute_slice_carryover(
            sliced.filter("_divided"), group_keys, order_by, sums, previous
        )
        carryover = (
            F.broadcast(carryover) if len(bounds) < MAX_BROADCAST_SLICES else carryover
        )
        result = lookup_join(result, carryover, ["_slice", *group_keys]).withColumns(
            {name: F.expr(f"{name} + coalesce(_inherited_{name}, 0)") for name in sums}
            | {name: F.coalesce(name, f"_inherited_{name}") for name in previous}
        )
    return result.select(*rows.columns, *sums, *previous)


def _compute_slice_carryover(
    split_groups: DataFrame,
    group_keys: list[str],
    order_by: Sequence[str],
    sums: dict[str, str],
    previous: dict[str, str],
) -> DataFrame:
    """Compute the state carried into each slice of a split group from its preceding slices."""
    sort_key = f"struct({', '.join(order_by)})"
    slice_summaries = split_groups.groupBy("_slice", *group_keys).agg(
        *(F.expr(f"sum({sql}) AS {name}") for name, sql in sums.items()),
        *(
            F.expr(f"max_by({sql}, if({sql} IS NULL, NULL, {sort_key})) AS {name}")
            for name, sql in previous.items()
        ),
    )
    window = Window.partitionBy(*group_keys).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return slice_summaries.select(
        "_slice",
        *group_keys,
        *(
            F.sum(name).over(preceding_window).alias(f"_inherited_{name}")
            for name in sums
        ),
        *(
            F.last(name, True).over(preceding_window).alias(f"_inherited_{name}")
            for name in previous
        ),
    )


def _sample_slice_boundaries(keys: DataFrame, group_keys: list[str]) -> list[Row]:
    """Return ascending boundary keys for large groups as JSON, evenly spaced in a bounded sample."""
    row_count, spark = keys.count(), keys.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(num_partitions, 2 * spark.sparkContext.defaultParallelism)
    min_slices = max(
        4,
        num_tasks * (GROUP_SLICES_PER_TASK if group_keys else 1),
        row_count / ROWS_PER_SLICE,
    )
    num_slices = 2 ** math.ceil(math.log2(min_slices))
    sample_size = max(
        num_slices * MIN_SAMPLES_PER_SLICE,
        min(num_slices * SAMPLES_PER_SLICE, SAMPLE_SIZE_BUDGET),
    )
    fraction = min(1.0, sample_size / max(row_count, 1))
    bounds_expr = f"""
        transform(sequence(1L, {num_slices - 1}L), cut ->
            coalesce(to_json(get(sample, int(cut * size(sample) div {num_slices}))), '{{}}'))"""
    bounds = (
        keys.sample(fraction, seed=1)
        .selectExpr("sort_array(collect_list(struct(*))) AS sample")
        .selectExpr(f"explode({bounds_expr}) AS key")
        .withColumn("parsed", F.from_json("key", keys.schema))
        .select(
            "key",
            _group_hash([f"parsed.{name}" for name in group_keys]).alias("group_hash"),
        )
        .collect()
    )
    bounds_per_group = Counter(bound.group_hash for bound in bounds)
    return [bound for bound in bounds if bounds_per_group[bound.group_hash] > 1]


def _group_hash(group_keys: list[str]) -> Column:
    return F.xxhash64(*group_keys) if group_keys else F.lit(0)


def _with_slice(rows: DataFrame, keys: list[str], bounds: list[str]) -> DataFrame:
    """Add ``_slice``: in ``_divided`` groups, count the bounds <= the key by binary search."""
    pivot_schema = f"array<{rows.select(*keys).schema.simpleString()}>"
    search_step = F.expr("2 * _slice + int(_divided AND _key >= _pivots[_slice])")
    rows = rows.withColumns({"_key": F.struct(*keys), "_slice": F.lit(0)})
    stride = 2 ** len(bounds).bit_length()
    padded = bounds + bounds[-1:] * (stride - 1 - len(bounds))
    while stride > 1:
        pivots = f"[{','.join(padded[stride // 2 - 1 :: stride])}]"
        rows = rows.withColumn("_pivots", F.from_json(F.lit(pivots), pivot_schema))
        rows = rows.withColumn("_slice", search_step)
        stride //= 2
    return rows.drop("_key", "_pivots")
