"""Near-duplicate vector detection using an epsilon grid order join (Böhm et al., 2001).

For unit vectors, a cosine similarity threshold is equivalent to a distance threshold, epsilon.
Vectors are projected onto their top principal axes, which never increases distances, and sorted
by cell in a grid of width epsilon. Intervals of the sorted vectors are joined recursively, pruning
pairs whose bounding boxes are more than epsilon apart. Spark recurses down to blocks of bounded
size, then sends each remaining block pair to a task that continues down to leaf intervals. Exact
cosine similarity is computed only for vectors whose projections are within epsilon.

The result is exact. Cost depends on the variance explained by the top axes: without low-dimensional
structure nothing can be pruned, and the cost is quadratic in the number of vectors per label.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.expressions import quote_identifier
from tillstar.llm.tasks import UnionFind, lengths, to_list_array, map_slices
from tillstar.operators.graph import find_connected_components
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialize, materialize_with_metrics
from tillstar.operators.running import with_running_columns

GRID_AXES = 16
# Maximum number of leading dimensions used for PCA. The choice of axes does not affect the result.
AXIS_COMPONENTS = 1024
# Spark splits an interval into 2 ** PART_BITS parts; a task bisects it down to LEAF_SIZE vectors.
PART_BITS = 4
LEAF_SIZE = 256
# Vector elements per block. Larger blocks are replicated to fewer tasks but use more task memory.
BLOCK_COMPONENTS = 2**21
# Added to each bound so that float32 rounding cannot prune a true match.
TOLERANCE = 1e-5

_VALID_VECTOR_FILTER = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x <> 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_BLOCKING_KEYS = ["label", "width"]


def near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float,
    *,
    vector_id: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    block_size: int | None = None,
) -> DataFrame:
    """Match vectors with the same ``label`` and dimension, and cosine similarity >= ``min_cosine``.

    Returns one row per input row with its integer ``vec_id``, ``n_links`` (the number of other
    rows it matches directly), ``component_id`` (the smallest id in its connected component) and
    ``kept`` (whether ``vec_id`` equals ``component_id``).

    A row has no matches if its id or label is null, or if its vector is null, zero, or contains a
    null or non-finite element. Repeated rows count as duplicates. If ``label`` is None, vectors
    are compared regardless of label. Other columns are ignored. Empty input gives empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    epsilon = math.sqrt(2 - 2 * min_cosine) + TOLERANCE
    digest = (
        "struct(xxhash64(label, vector) AS one, xxhash64(1, vector, label) AS other)"
    )
    hashed_df = df.selectExpr(
        f"bigint({quote_identifier(vector_id)}) AS vec_id",
        f"{quote_identifier(vector)} AS vector",
        f"{quote_identifier(label) if label else 0} AS label",
    ).withColumn("digest", F.expr(f"if({_VALID_VECTOR_FILTER}, {digest}, NULL)"))

    distinct_df, metrics = materialize_with_metrics(
        hashed_df.filter(_VALID_VECTOR_FILTER)
        .groupBy("label", "digest")
        .agg(
            *map(
                F.expr,
                [
                    "min(vec_id) AS node",
                    "count(*) AS copies",
                    "first(vector) AS vector",
                ],
            )
        )
        .withColumn("width", F.size("vector")),
        width="coalesce(max(width), 1)",
    )
    axes = _principal_axes(distinct_df, min(metrics["width"], AXIS_COMPONENTS))
    block_size = block_size or math.ceil(BLOCK_COMPONENTS / metrics["width"])
    grid_df = _grid_order(distinct_df, axes, epsilon, block_size)
    block_pairs_df = _candidate_block_pairs(grid_df, axes.shape[1], epsilon)
    matches_df = materialize(
        _join_tiles(distinct_df, grid_df, block_pairs_df, epsilon, min_cosine)
    )

    degrees_df = matches_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    roots_df = find_connected_components(matches_df.select("node", "root"))
    nodes_df = distinct_df.select("digest", "node", "copies").join(
        degrees_df, "node", "left"
    )
    return (
        lookup_join(
            hashed_df.select("vec_id", "digest"),
            nodes_df.join(roots_df, "node", "left"),
            "digest",
        )
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
            "coalesce(root, node, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Return L2-normalized vectors as matrix rows, zero-padded or truncated to ``dim``."""
    sizes = lengths(vectors)
    offsets = np.cumsum(sizes) - sizes
    values = vectors.flatten().cast(pa.float64(), safe=False).to_numpy()
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    values = values / np.repeat(np.maximum.reduceat(np.abs(values), offsets), sizes)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, offsets)), sizes)
    matrix = np.zeros((len(sizes), dim))
    in_bounds = np.arange(len(values)) - np.repeat(offsets, sizes) < dim
    matrix[np.arange(dim) < sizes[:, None]] = values[in_bounds]
    return matrix


def _principal_axes(distinct_df: DataFrame, dim: int) -> np.ndarray:
    """Compute PCA axes from per-partition moments, as orthonormal columns by descending variance."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            augmented = np.insert(_unit_vectors(batch["vector"], dim), 0, 1.0, axis=1)
            sums += augmented.T @ augmented
        indices = np.flatnonzero(np.tril(sums))
        yield pa.record_batch({"place": indices, "moment": sums.flat[indices]})

    partial_df = distinct_df.select("vector").mapInArrow(
        sum_moments, "place long, moment double"
    )
    totals = partial_df.groupBy("place").agg(F.sum("moment").alias("moment")).toArrow()
    sums = np.zeros((dim + 1, dim + 1))
    sums.flat[totals["place"].to_numpy()] = totals["moment"].to_numpy()
    scatter = sums[1:, 1:] - np.outer(sums[1:, 0], sums[1:, 0]) / max(sums[0, 0], 1)
    return np.linalg.eigh(scatter, "L").eigenvectors[:, ::-1][:, :GRID_AXES].copy()


def _grid_order(
    distinct_df: DataFrame, axes: np.ndarray, epsilon: float, block_size: int
) -> DataFrame:
    """Compute each node's projected ``point``, rank in grid order (``place``) and ``block``."""

    def project(vectors: pa.ListArray) -> pa.ListArray:
        points = (_unit_vectors(vectors, len(axes)) @ axes).astype(np.float32)
        return to_list_array(points.ravel(), [axes.shape[1]] * len(points))

    point_col = map_slices(project, F.col("vector"), "array<float>").alias("point")
    points_df = materialize(
        distinct_df.select(*_BLOCKING_KEYS, "node", "digest", point_col)
    )
    cells_df = points_df.withColumn(
        "cell", F.expr(f"transform(point, x -> floor(x / {epsilon!r}D))")
    )
    ranked_df = with_running_columns(
        cells_df, ["cell", "node"], partition_by=_BLOCKING_KEYS, sums={"place": "1"}
    )
    block_col = F.expr(f"(place - 1) div {block_size:d}")
    return materialize(ranked_df.drop("cell").withColumn("block", block_col))


def _candidate_block_pairs(
    grid_df: DataFrame, num_axes: int, epsilon: float
) -> DataFrame:
    """Find block pairs ``a`` <= ``b`` with bounding boxes within epsilon, pruning top-down."""

    def aggregate_bounds(low_col: str, high_col: str) -> list[Column]:
        return [
            F.array(
                *(F.expr(f"min({low_col}[{axis}])") for axis in range(num_axes))
            ).alias("low"),
            F.array(
                *(F.expr(f"max({high_col}[{axis}])") for axis in range(num_axes))
            ).alias("high"),
        ]

    blocks_df, metrics = materialize_with_metrics(
        grid_df.groupBy(*_BLOCKING_KEYS, "block").agg(
            *aggregate_bounds("point", "point")
        ),
        last="coalesce(max(block), 0)",
    )
    gaps = (
        f"greatest(a_low[{i}] - b_high[{i}], b_low[{i}] - a_high[{i}], 0)"
        for i in range(num_axes)
    )
    within_epsilon = (
        f"{' + '.join(f'pow({gap}, 2)' for gap in gaps)} <= {epsilon**2!r}D"
    )

    pairs_df = blocks_df.filter("block = 0").selectExpr(
        *_BLOCKING_KEYS, "0L AS a", "0L AS b"
    )
    for shift in reversed(range(0, metrics["last"].bit_length(), PART_BITS)):
        intervals_df = blocks_df.groupBy(
            *_BLOCKING_KEYS, F.shiftright("block", shift)
        ).agg(*aggregate_bounds("low", "high"))
        for side in "ab":
            first_child = f"shiftleft({side}, {PART_BITS})"
            children = F.expr(
                f"explode(sequence({first_child}, {first_child} + {2**PART_BITS - 1}))"
            )
            bounds_df = intervals_df.toDF(
                *_BLOCKING_KEYS, side, f"{side}_low", f"{side}_high"
            )
            pairs_df = lookup_join(
                pairs_df.withColumn(side, children),
                bounds_df,
                [*_BLOCKING_KEYS, side],
                "inner",
            )
        pairs_df = pairs_df.filter(f"a <= b AND {within_epsilon}").select(
            *_BLOCKING_KEYS, "a", "b"
        )
    return pairs_df


def _join_tiles(
    distinct_df: DataFrame,
    grid_df: DataFrame,
    block_pairs_df: DataFrame,
    epsilon: float,
    min_cosine: float,
) -> DataFrame:
    """Return each matched ``node``, its match count (``partners``) and ``root``, per block pair."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("place").combine_chunks().to_batches()[0]
        nodes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        points = tile["point"].flatten().to_numpy().reshape(len(nodes), -1)
        normalized = _unit_vectors(tile["vector"], tile["width"][0].as_py())
        degrees = np.zeros(len(nodes), np.int64)
        union_find = UnionFind(nodes)
        a_rows = range(np.searchsorted(blocks, blocks[0], "right"))
        b_rows = range(np.searchsorted(blocks, blocks[-1]), len(blocks))
        for left, right in _candidate_rows(points, a_rows, b_rows, epsilon):
            matches = (normalized[left] @ normalized[right].T >= min_cosine) & (
                left[:, None] < right
            )
            if matches.any():
                degrees[left] += matches @ copies[right]
                degrees[right] += copies[left] @ matches
                left_idx, right_idx = np.nonzero(matches)
                union_find.unite(left[left_idx], right[right_idx])
        result = pa.table(
            {"node": nodes, "partners": degrees, "root": union_find.smallest_ids()}
        )
        return result.filter(degrees > 0)

    tile_blocks_df = block_pairs_df.withColumn(
        "block", F.expr("explode(array_distinct(array(a, b)))")
    )
    tile_nodes_df = grid_df.join(tile_blocks_df, [*_BLOCKING_KEYS, "block"])
    return (
        tile_nodes_df.join(distinct_df.select("digest", "copies", "vector"), "digest")
        .drop("digest")
        .groupBy(*_BLOCKING_KEYS, "a", "b")
        .applyInArrow(join_tile, "node long, partners long, root long")
    )


def _candidate_rows(
    points: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each candidate leaf pair, yield the rows within epsilon of a point in the other leaf.

    Points are augmented with two extra dimensions so that the dot product of a left and a right
    point equals ``(epsilon**2 - distance**2) / 2``.
    """
    half_sq_norms = np.square(points, dtype=float).sum(axis=1) / 2
    ones = np.ones(len(points))
    left_aug = np.column_stack([points, epsilon**2 / 2 - half_sq_norms, ones]).astype(
        np.float32
    )
    right_aug = np.column_stack([points, ones, -half_sq_norms]).astype(np.float32)
    for left_leaf, right_leaf in _candidate_leaf_pairs(points, left, right, epsilon):
        is_close = (
            left_aug[left_leaf.start : left_leaf.stop]
            @ right_aug[right_leaf.start : right_leaf.stop].T
            >= -TOLERANCE
        )
        if is_close.any():
            rows = np.flatnonzero(is_close.any(axis=1))
            columns = np.flatnonzero(is_close.any(axis=0))
            yield left_leaf.start + rows, right_leaf.start + columns


def _candidate_leaf_pairs(
    points: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Yield leaf interval pairs in which a ``left`` row may match a later ``right`` row."""

    @functools.cache
    def get_bounds(interval: range) -> tuple[np.ndarray, np.ndarray]:
        interval_points = points[interval.start : interval.stop]
        return interval_points.min(axis=0), interval_points.max(axis=0)

    def split_interval(interval: range) -> list[range]:
        middle = len(interval) // 2
        return (
            [interval[:middle], interval[middle:]]
            if len(interval) > LEAF_SIZE
            else [interval]
        )

    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        (left_low, left_high), (right_low, right_high) = get_bounds(left), get_bounds(
            right
        )
        gaps = np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
        if left[0] >= right[-1] or np.linalg.norm(gaps) > epsilon:
            continue
        if max(len(left), len(right)) <= LEAF_SIZE:
            yield left, right
        else:
            stack += itertools.product(split_interval(left), split_interval(right))
