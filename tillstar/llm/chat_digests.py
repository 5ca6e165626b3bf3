"""Digests of formatted conversations, for validating a training set against its source."""

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""


def compute_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute one digest row per conversation from all its ``ChatFormatter.read_back`` parts.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and
    ``loss_sha256`` hashes the text selected by the loss mask. Lengths are in code points.
    """
    parts = decoded_df.selectExpr(
        "bigint(conv_id)",
        "part",
        "whole",
        "bigint(size(turns)) AS n_turns",
        r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '') AS said",
        "loss_text",
        "bigint(length(formatted_text)) AS formatted_chars",
    )
    single_part_digests = parts.filter("whole").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(said, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )
    return single_part_digests.union(_multipart_digests(parts.filter("NOT whole")))


def _multipart_digests(parts: DataFrame) -> DataFrame:
    """Hash each conversation's parts incrementally and in order, since SHA-256 is sequential."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        for conv_id, conv_parts in itertools.groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in conv_parts:
                turns_hash.update(part["said"].encode())
                loss_hash.update(part["loss_text"].encode())
                n_turns += part["n_turns"]
                loss_chars += len(part["loss_text"])
                formatted_chars += part["formatted_chars"]
            yield pa.record_batch(
                {
                    "conv_id": pa.array([conv_id], pa.int64()),
                    "n_turns": [n_turns],
                    "turns_sha256": [turns_hash.hexdigest()],
                    "loss_chars": [loss_chars],
                    "loss_sha256": [loss_hash.hexdigest()],
                    "formatted_chars": [formatted_chars],
                }
            )

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(hash_partition, _DIGEST_SCHEMA)
