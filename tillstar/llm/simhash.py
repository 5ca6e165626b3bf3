"""Near-duplicate text detection using SimHash fingerprints (Charikar, 2002) and ball hashing.

Two fingerprints are within Hamming distance 2r if and only if their Hamming balls of radius r
share a variant. Each distinct fingerprint therefore emits its variants, and fingerprints that
emit the same variant are linked.

A radius of 2 gives 2,081 variants, so they are shuffled in packed form: one row represents all
variants of a fingerprint with the same bit prefix. Each prefix defines a bucket (``cell``), which
the receiving task unpacks. The number of cells scales with the number of fingerprints. Oversized
cells are subdivided by the next bits, down to a single variant if necessary, so large groups of
near duplicates cannot overload a task and no variant is dropped.
"""

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.expressions import sql_literal, unique_column_name, text_or_empty
from tillstar.llm.tasks import UnionFind, map_slices
from tillstar.operators.graph import find_connected_components
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialize, materialize_with_metrics

HASH_SEED = 42
# Maximum number of variants a task unpacks at once. Each takes about 30 bytes.
CELL_VARIANTS = 4_000_000
# Maximum average cell load. The headroom keeps random variation from overflowing a cell.
CELL_LOAD_FACTOR = 0.8
# Number of additional prefix bits used to subdivide an oversized cell.
PARTITION_BITS = 8


def fingerprint(text: str = "text", shingle_size: int = 4) -> Column:
    """Return the text's SimHash as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes, counting repeats. ASCII
    letters are lowercased, and each shingle is ``shingle_size`` words joined by spaces and hashed
    with XXH64. A shorter text forms a single shingle. Null text or text without words returns 0.
    """

    def hash_text(content: bytes) -> bytes:
        words = content.lower().split()
        shifted = (words[offset:] for offset in range(min(shingle_size, len(words))))
        shingles = map(b" ".join, zip(*shifted))
        hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED))
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(b"".join(map(hash_text, texts.to_pylist())), np.int64)
        )

    return map_slices(hash_batch, F.expr(f"binary({text_or_empty(text)})"), "long")


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Fingerprint each row's full ``text`` and group the results with ``fingerprint_groups``.

    Only ``doc_id`` and ``text`` are used. Duplicate rows are preserved, and empty input produces
    empty output.
    """
    fingerprints_df = docs.select(
        "doc_id", fingerprint("text", shingle_size).alias("fingerprint")
    )
    return fingerprint_groups(materialize(fingerprints_df), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per near-duplicate group, with columns unchanged.

    Rows that share an ID must have the same text. Rows with a null ID belong to no group and are
    always kept.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy_no")
    duplicate_ids_df, metrics = materialize_with_metrics(
        near_duplicate_groups(docs, shingle_size, max_distance)
        .groupBy(F.col("doc_id").alias(key_col))
        .agg(
            F.expr("bool_or(doc_id = component_id) AS stays"),
            F.count("*").alias("copies"),
        )
        .filter("NOT stays OR copies > 1"),
        repeated="count_if(stays)",
    )
    join_condition = F.expr(f"doc_id = {key_col}")
    unique_df = docs.join(duplicate_ids_df.select(key_col), join_condition, "left_anti")
    if not metrics["repeated"]:
        return unique_df
    repeated_df = docs.join(
        duplicate_ids_df.filter("stays").select(key_col), join_condition, "left_semi"
    )
    window = Window.partitionBy("doc_id").orderBy(F.xxhash64(F.to_json(F.struct("*"))))
    deduped_df = repeated_df.withColumn(
        row_number_col, F.row_number().over(window)
    ).filter(f"{row_number_col} = 1")
    return unique_df.union(deduped_df.drop(row_number_col))


def fingerprint_groups(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_cell_variants: int = CELL_VARIANTS,
) -> DataFrame:
    """Return each row's integer ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ID in the connected component. Rows with a null ID or fingerprint are not linked and
    get a null component. ``fingerprints_df`` is read twice, so it should be materialized.
    """
    is_valid = "doc_id IS NOT NULL AND fingerprint IS NOT NULL"
    nodes_df, metrics = materialize_with_metrics(
        fingerprints_df.filter(is_valid)
        .groupBy("fingerprint")
        .agg(F.expr("bigint(min(doc_id)) AS node")),
        count="count(*)",
    )
    components_df = find_connected_components(
        _find_edges(nodes_df, metrics["count"], max_distance, max_cell_variants)
    )
    return lookup_join(
        fingerprints_df, nodes_df.join(components_df, "node", "left"), "fingerprint"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        f"if({is_valid}, coalesce(root, node), NULL) AS component_id",
    )


def _find_edges(
    nodes_df: DataFrame, num_nodes: int, max_distance: int, max_cell_variants: int
) -> DataFrame:
    """Return edges that produce the same connected components as the full similarity graph.

    In a packed row, ``cell`` is the variants' shared bit prefix and ``spare`` is the number of bit
    flips still available for the remaining ``suffix_bits``.
    """
    radius = (max_distance + 1) // 2
    packed_df = nodes_df.selectExpr(
        "node", "fingerprint", "0L AS cell", f"{radius} AS spare"
    )
    edge_dfs, suffix_bits = [], 64
    for num_bits in _partition_bit_widths(num_nodes, radius, max_cell_variants):
        suffix_bits -= num_bits
        packed_df = _with_next_bits(packed_df, num_bits, suffix_bits, radius)
        ball_sizes = _hamming_ball_sizes(suffix_bits, radius)
        oversized_df, metrics = materialize_with_metrics(
            packed_df.groupBy("cell")
            .agg(
                F.expr(
                    f"sum({sql_literal(ball_sizes, 'array<long>')}[spare]) AS variants"
                )
            )
            .filter(f"variants > {max_cell_variants} AND {suffix_bits} > 0"),
            cells="count(*)",
        )
        if not metrics["cells"]:
            edge_dfs.append(_edges_within_cells(packed_df, suffix_bits, max_distance))
            break
        flagged_df = materialize(lookup_join(packed_df, oversized_df, "cell"))
        edge_dfs.append(
            _edges_within_cells(
                flagged_df.filter("variants IS NULL"), suffix_bits, max_distance
            )
        )
        packed_df = flagged_df.filter("variants IS NOT NULL")
    return functools.reduce(DataFrame.union, edge_dfs)


def _partition_bit_widths(
    num_nodes: int, radius: int, max_cell_variants: int
) -> list[int]:
    """Return the number of prefix bits added at each partitioning level.

    Wider prefixes produce more rows, so the first level is only as wide as needed.
    """
    num_cells = math.ceil(
        num_nodes
        * _hamming_ball_sizes(64, radius)[-1]
        / (CELL_LOAD_FACTOR * max_cell_variants)
    )
    first_width = min(
        max((num_cells - 1).bit_length(), PARTITION_BITS), 64 - PARTITION_BITS
    )
    return [
        first_width,
        *(
            min(remaining, PARTITION_BITS)
            for remaining in range(64 - first_width, 0, -PARTITION_BITS)
        ),
    ]


def _hamming_ball_sizes(num_bits: int, radius: int) -> list[int]:
    """Return the Hamming ball size (number of ``_flip_masks``) for radii 0 through ``radius``."""
    return list(itertools.accumulate(math.comb(num_bits, k) for k in range(radius + 1)))


def _flip_masks(num_bits: int, max_flips: int) -> list[int]:
    """Return all bitmasks of width ``num_bits`` with at most ``max_flips`` bits set."""
    bit_values = [1 << position for position in range(num_bits)]
    return [
        sum(subset)
        for k in range(max_flips + 1)
        for subset in itertools.combinations(bit_values, k)
    ]


def _with_next_bits(
    packed_df: DataFrame, num_bits: int, suffix_bits: int, radius: int
) -> DataFrame:
    masks_sql = sql_literal(
        [_flip_masks(num_bits, max_flips) for max_flips in range(radius + 1)],
        "array<array<long>>",
    )
    next_bits_sql = f"shiftright(fingerprint, {suffix_bits}) & {2**num_bits - 1}L"
    return packed_df.withColumn(
        "flips", F.expr(f"explode({masks_sql}[spare])")
    ).selectExpr(
        "node",
        "fingerprint",
        f"shiftleft(cell, {num_bits}) | (({next_bits_sql}) ^ flips) AS cell",
        "spare - bit_count(flips) AS spare",
    )


def _edges_within_cells(
    packed_df: DataFrame, suffix_bits: int, max_distance: int
) -> DataFrame:
    """Link fingerprints that share a variant to the one nearest that variant.

    This is enough to connect every pair within ``max_distance``.
    """
    balls = [
        np.array(_flip_masks(suffix_bits, max_flips), np.uint64)
        for max_flips in range((max_distance + 3) // 2)
    ]

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        nodes = cell["node"].to_numpy()
        remaining_flips = cell["spare"].to_numpy()
        fingerprints = cell["fingerprint"].to_numpy().view(np.uint64)
        centers = cell["cell"].to_numpy().view(
            np.uint64
        ) << suffix_bits | fingerprints & (2**suffix_bits - 1)
        rows_by_radius = [
            np.flatnonzero(remaining_flips == radius).astype(np.int32)
            for radius in range(len(balls))
        ]
        variants = np.concatenate(
            [
                (centers[rows, None] ^ masks).ravel()
                for rows, masks in zip(rows_by_radius, balls)
            ]
        )
        source_rows = np.concatenate(
            [np.repeat(rows, len(masks)) for rows, masks in zip(rows_by_radius, balls)]
        )

        order = np.argsort(variants)
        variants = variants[order]
        match_indices = np.flatnonzero(variants[1:] == variants[:-1])
        collisions = np.union1d(match_indices, match_indices + 1)
        variants = variants[collisions]
        source_rows = source_rows[order[collisions]]
        source_rows = source_rows[
            np.lexsort(
                [np.bitwise_count(fingerprints[source_rows] ^ variants), variants]
            )
        ]
        nearest_rows = source_rows[np.searchsorted(variants, variants)]
        within_distance = (
            np.bitwise_count(fingerprints[source_rows] ^ fingerprints[nearest_rows])
            <= max_distance
        )

        union_find = UnionFind(nodes)
        union_find.unite(source_rows[within_distance], nearest_rows[within_distance])
        roots = union_find.smallest_ids()
        return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

    cells = packed_df.select("cell", "node", "fingerprint", "spare").groupBy("cell")
    return cells.applyInArrow(find_cell_edges, "node long, root long")
