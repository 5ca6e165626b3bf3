"""Size-balanced sharding using sample-based range partitioning.

Each record is keyed by the hash of its group, then the hash of its ID. Keys are sampled in
proportion to record size, and the sample quantiles become range boundaries, with many ranges per
shard. Exact range sizes are computed, and oversized ranges are resampled and split again. Ranges
are then greedily assigned to shards, largest first. A group stays in one shard unless it exceeds
the target shard size.

Only the sample and one row per range are collected to the driver, and executors run only built-in
functions. A record's range is a pure function of its key, so task retries are deterministic.
"""

import heapq
import itertools
from collections.abc import Iterable, Iterator
from operator import attrgetter

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillstar.llm.expressions import (
    sql_literal,
    quote_identifier,
    unique_column_name,
    deterministic_uniform,
)
from tillstar.operators.lineage import materialize

RANGES_PER_SHARD = 32
RANGES_PER_TASK = 4
SAMPLES_PER_RANGE = 16
# A range is oversized if it exceeds this multiple of the target range size.
MAX_SKEW_FACTOR = 2

Key = tuple[int, int]


def assign_shards(
    records: DataFrame,
    num_shards: int,
    *,
    size: str,
    group: str,
    record_id: str = "doc_id",
    ranges: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot`` (the row index within the shard), both zero-based.

    ``ranges`` is the target range count and bounds the work on the driver. It defaults to
    ``RANGES_PER_SHARD`` per shard, with at least ``RANGES_PER_TASK`` per shuffle partition.

    Sizes that are null or below 1 count as 1. Null groups and IDs are treated as ordinary values.
    Rows with the same group and ID share a shard but get separate slots. Some shards may be empty
    if there are fewer groups than shards, and a record larger than the target shard size gets its
    own shard. Other columns are unchanged.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_sql = f"shiftrightunsigned(xxhash64({seed:d}, {{}}), 2)".format
    key_sql = f"named_struct('grp', {hash_sql(quote_identifier(group))}, 'member', {hash_sql(quote_identifier(record_id))})"
    sizes_df = records.selectExpr(
        f"{key_sql} AS key", f"greatest(bigint({quote_identifier(size)}), 1) AS size"
    )
    boundaries, range_stats = _split(
        materialize(sizes_df),
        ranges or max(RANGES_PER_SHARD * num_shards, RANGES_PER_TASK * num_partitions),
    )
    assignments = _assign_ranges_to_shards(range_stats, num_shards)
    assignments = [assignments.get(range_no) for range_no in range(len(boundaries) + 1)]
    assignments = sql_literal(
        assignments, "array<struct<shard: int, first_slot: long>>"
    )

    key_col, range_col, partition_col = (
        unique_column_name(records, name) for name in ("key", "range_no", "task")
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_col, range_col).orderBy(key_col)
    )
    return (
        records.withColumn(key_col, F.expr(key_sql))
        .withColumn(range_col, F.expr(_range_index(key_col, boundaries)))
        .withColumn(
            partition_col,
            F.expr(f"int({range_col} * {num_partitions}L div {len(boundaries) + 1})"),
        )
        .repartitionById(num_partitions, partition_col)
        .withColumn("shard", F.expr(f"{assignments}[{range_col}].shard"))
        .withColumn(
            "slot", F.expr(f"{assignments}[{range_col}].first_slot - 1") + row_number
        )
        .drop(key_col, range_col, partition_col)
    )


def write_shards(
    docs: DataFrame, output_dir: str, num_shards: int, text: str = "text"
) -> None:
    """Write a new Parquet dataset partitioned by shard, co-locating identical texts."""
    size_col = unique_column_name(docs, "size")
    sized_df = docs.withColumn(
        size_col, F.expr(f"octet_length({quote_identifier(text)}) + 1")
    )
    sharded_df = assign_shards(sized_df, num_shards, size=size_col, group=text).drop(
        size_col
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _range_index(key_col: str, boundaries: list[Key]) -> str:
    """Return SQL that counts the boundaries at or below the key using binary search."""
    boundaries_sql = sql_literal(
        [{"grp": grp, "member": member} for grp, member in boundaries],
        "array<struct<grp: long, member: long>>",
    )
    strides = [2**bit for bit in reversed(range(len(boundaries).bit_length()))]
    return f"""aggregate({sql_literal(strides, "array<int>")}, 0, (passed, stride) ->
        if({key_col} >= get({boundaries_sql}, passed + stride - 1), passed + stride, passed))"""


def _split(sizes_df: DataFrame, num_ranges: int) -> tuple[list[Key], list[Row]]:
    """Split until no splittable range is oversized, and return the boundaries and range stats."""
    boundaries: list[Key] = []
    while True:
        ranged_df = sizes_df.withColumn(
            "range_no", F.expr(_range_index("key", boundaries))
        )
        agg_exprs = (
            "count(*) AS rows",
            "sum(size) AS size",
            "min(key) AS low",
            "max(key) AS high",
        )
        range_stats = sorted(
            ranged_df.groupBy("range_no").agg(*map(F.expr, agg_exprs)).collect()
        )
        target_size = sum(stats.size for stats in range_stats) / num_ranges
        oversized = {
            stats.range_no: stats
            for stats in range_stats
            if stats.low != stats.high
            and (stats.size > MAX_SKEW_FACTOR * target_size or not boundaries)
        }
        if not oversized:
            return boundaries, range_stats
        sample_interval = f"{target_size / SAMPLES_PER_RANGE!r}D"
        sample_df = (
            ranged_df.filter(
                f"{deterministic_uniform('key', str(len(boundaries)))} * {sample_interval} < size"
            )
            .filter(f"range_no IN ({', '.join(map(str, oversized))})")
            .groupBy("range_no", "key")
            .agg(F.expr(f"greatest(sum(size), {sample_interval}) AS weight"))
        )
        samples = {range_no: [] for range_no in oversized}
        for row in sorted(sample_df.collect()):
            samples[row.range_no].append(row)
        new_boundaries = {
            key
            for range_no, stats in oversized.items()
            for key in _split_points(stats, samples[range_no], target_size)
        }
        boundaries = sorted(new_boundaries.union(boundaries))


def _split_points(
    oversized_range: Row, sample: Iterable[Row], target_size: float
) -> Iterator[Key]:
    """Yield split points between a range's groups, or between members if it has only one group."""
    is_single_group = oversized_range.low.grp == oversized_range.high.grp

    def to_boundary(key: Row) -> Key:
        return key.grp, key.member if is_single_group else 0

    # This boundary guarantees that every pass splits the range, regardless of the sample.
    yield to_boundary(oversized_range.high)
    running_weight = 0.0
    for (grp, member), rows in itertools.groupby(
        sample, lambda row: to_boundary(row.key)
    ):
        weight = sum(row.weight for row in rows)
        running_weight += weight
        if running_weight > target_size:
            yield grp, member
            running_weight = weight
        if weight > target_size:
            yield (grp, member + 1) if is_single_group else (grp + 1, 0)
            running_weight = 0.0


def _assign_ranges_to_shards(
    range_stats: list[Row], num_shards: int
) -> dict[int, dict]:
    """Map each range to its shard and first slot.

    A group's ranges are bundled if they fit in one shard. Bundles are assigned to the least-loaded
    shard, largest first.
    """
    target_shard_size = sum(stats.size for stats in range_stats) / num_shards
    bundles = []
    for _, group_ranges in itertools.groupby(range_stats, attrgetter("low.grp")):
        bundle = list(group_ranges)
        fits_in_shard = sum(stats.size for stats in bundle) <= target_shard_size
        bundles += [bundle] if fits_in_shard else [[stats] for stats in bundle]

    assignments = {}
    shard_heap = [(0, shard, 0) for shard in range(num_shards)]
    for bundle in sorted(
        bundles, key=lambda bundle: -sum(stats.size for stats in bundle)
    ):
        size, shard, row_count = heapq.heappop(shard_heap)
        for stats in bundle:
            assignments[stats.range_no] = {"shard": shard, "first_slot": row_count}
            size = size + stats.size
            row_count = row_count + stats.rows
        heapq.heappush(shard_heap, (size, shard, row_count))
    return assignments
