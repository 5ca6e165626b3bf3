"""Apply a chat template at the token level to produce token ids and a loss mask.

Each role and text is encoded separately and the template's markers are inserted as reserved ids,
so no token spans a boundary and no text can encode to a marker. Control strings within a text are
also escaped, so the formatted text is as unambiguous as the ids.
"""

import json
import re
from array import array
from dataclasses import astuple, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.bpe import Codec, validate_definition
from tillstar.llm.expressions import text_or_empty
from tillstar.llm.tasks import (
    lengths,
    to_list_array,
    sizes_to_offsets,
    map_slices,
    cache_per_worker,
    read_tokenizer,
)
from tillstar.operators.joins import lookup_join
from tillstar.operators.lineage import materialize

_ESCAPED = re.compile(r"\\(\\?)")
# Each turn has five segments: marker, role, marker, text, marker.
_SEGMENTS, _TEXT_SEGMENT = 5, 3


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a turn's role and terminate its text.

    They use the first three ids after the vocabulary. Within a role or text, a control string is
    escaped by inserting a backslash after its first character, and backslashes are doubled.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"

    def __post_init__(self):
        if any(len(marker) < 2 or "\\" in marker for marker in astuple(self)):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def escape(self, content: str) -> str:
        """Escape control strings and backslashes in ``content``."""
        return self._first_characters.sub(r"\g<0>\\", content)

    @staticmethod
    def unescape(content: str) -> str:
        """Reverse ``escape`` to recover the original content."""
        return _ESCAPED.sub(r"\1", content)

    @cached_property
    def _first_characters(self) -> re.Pattern:
        markers = *astuple(self), "\\"
        return re.compile(
            "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in markers)
        )


class ChatFormatter:
    """Encodes and decodes conversations with a lossless byte-level BPE tokenizer."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str,
        template: ChatTemplate = ChatTemplate(),
        trained_role: str = "assistant",
        train_on_turn_end: bool = False,
    ):
        definition = validate_definition(read_tokenizer(tokenizer_path).decode())
        spec = json.loads(definition)
        if spec["normalizer"] or not spec["decoder"]:
            raise ValueError("the tokenizer must give back every text as it was")
        self._codec = cache_per_worker(spark, Codec, definition)
        self._template = template
        self._trained = trained_role, train_on_turn_end

    def format(self, turns: DataFrame, max_turns: int = 1024) -> DataFrame:
        """Build ``input_ids`` and ``loss_mask`` from ``conv_id``, ``turn``, ``role`` and ``text``.

        The mask is true for the trained role's text. Each conversation produces one row with
        ``whole`` set to true, unless it exceeds ``max_turns``. Longer ones are split across tasks
        into rows of at most ``max_turns`` turns, whose order is given by ``part``.

        Turns are sorted by number (nulls last), then by role and text. A null role or text is
        treated as empty, duplicate rows are kept, and rows with a null id form one conversation.
        Text is never truncated, other columns are ignored, and empty input gives empty output.
        """
        get_codec = self._codec
        template = self._template
        mask_options = self._trained

        def encode_batch(parts: pa.ListArray) -> pa.Array:
            return _encode_parts(parts, get_codec(), template, *mask_options)

        def count_text_bytes(parts: pa.ListArray) -> np.ndarray:
            offsets = sizes_to_offsets(lengths(parts.flatten().field("text")))
            return np.diff(offsets[sizes_to_offsets(lengths(parts))])

        return_type = "input_ids array<int>, loss_mask array<boolean>"
        tokens = map_slices(
            encode_batch,
            F.col("turns"),
            return_type,
            count_text_bytes,
            filters_first=True,
        )
        parts = _group_turns_into_parts(turns, max_turns).withColumn("tokens", tokens)
        return parts.select("conv_id", "part", "whole", "tokens.*")

    def read_back(self, formatted: DataFrame) -> DataFrame:
        """Decode each formatted row using only its token ids and loss mask.

        Returns its ``turns`` (``role`` and ``text``) and the ``loss_text`` selected by the mask,
        both unescaped, and the ``formatted_text`` including control strings.
        """
        get_codec, template = self._codec, self._template
        return_type = """turns array<struct<role: string, text: string>>, loss_text string,
            formatted_text string"""
        texts = map_slices(
            lambda batch: _decode_parts(*batch.flatten(), get_codec(), template),
            F.struct("input_ids", "loss_mask"),
            return_type,
            lambda batch: lengths(batch.field("input_ids")),
            filters_first=True,
        )
        return formatted.withColumn("texts", texts).select(
            "conv_id", "part", "whole", "texts.*"
        )


def _group_turns_into_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Group turns in one shuffle, bucketing long conversations by turn range to limit skew."""
    normalized_turns = turns.selectExpr(
        "conv_id",
        "turn",
        f"{text_or_empty('role')} AS role",
        f"{text_or_empty('text')} AS text",
    )
    long_conversations = materialize(
        normalized_turns.groupBy("conv_id")
        .agg(
            F.expr(f"ceil(count(*) / {max_turns:d}) AS stretches"),
            F.expr("double(min(turn)) AS earliest"),
            F.expr("double(max(turn)) + 1 AS beyond"),
        )
        .filter("stretches > 1")
    )
    bucket_sql = """CASE WHEN stretches IS NULL THEN 0 WHEN turn IS NULL THEN stretches + 2
        ELSE coalesce(width_bucket(turn, earliest, beyond, stretches), 0) END"""
    keys = "conv_id", "whole", "stretch"
    turn_window = Window.partitionBy(*keys).orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    return (
        lookup_join(normalized_turns, long_conversations, "conv_id")
        .withColumns({"whole": F.isnull("stretches"), "stretch": F.expr(bucket_sql)})
        .withColumn("place", F.row_number().over(turn_window))
        .groupBy(
            *keys,
            F.expr(f"shiftleft(stretch, 31) + (place - 1) div {max_turns:d} AS part"),
        )
        .agg(F.expr("sort_array(collect_list(struct(place, role, text))) AS turns"))
    )


def _encode_parts(
    parts: pa.ListArray,
    codec: Codec,
    template: ChatTemplate,
    trained_role: str,
    train_on_turn_end: bool,
) -> pa.StructArray:
    """Encode all parts into one flat array, so a single prefix sum computes every loss mask."""
    roles, texts = (parts.flatten().field(key).to_pylist() for key in ("role", "text"))
    role_start, role_end, turn_end = (
        array("i", [codec.size + i]).tobytes() for i in range(3)
    )
    role_ids = {
        role: codec.encode_ordinary(template.escape(role)) for role in set(roles)
    }
    segments = []
    for role, text in zip(roles, map(template.escape, texts)):
        segments += (
            role_start,
            role_ids[role],
            role_end,
            codec.encode_ordinary(text),
            turn_end,
        )
    ids = np.frombuffer(b"".join(segments), np.int32)

    offsets = sizes_to_offsets(list(map(len, segments))) // ids.itemsize
    loss_segments = (
        _SEGMENTS * np.flatnonzero([role == trained_role for role in roles])
        + _TEXT_SEGMENT
    )
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[offsets[loss_segments]] += 1
    mask_deltas[offsets[loss_segments + 1 + train_on_turn_end]] -= 1
    mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

    sizes = np.diff(offsets[_SEGMENTS * sizes_to_offsets(lengths(parts))])
    fields = {
        "input_ids": to_list_array(ids, sizes),
        "loss_mask": to_list_array(mask, sizes),
    }
    return pa.StructArray.from_arrays(fields.values(), fields)


def _decode_parts(
    input_ids: pa.ListArray,
    loss_mask: pa.ListArray,
    codec: Codec,
    template: ChatTemplate,
) -> pa.StructArray:
    """Decode the span after each marker; the codec skips the marker itself as an unknown id."""
    ids = np.asarray(input_ids.flatten())
    mask = np.asarray(loss_mask.flatten())
    starts = np.flatnonzero(ids >= codec.size)
    spans_per_row = np.diff(
        np.searchsorted(starts, sizes_to_offsets(lengths(input_ids)))
    )

    def unescape_all(spans: pa.Array) -> pa.Array:
        return pa.array(map(template.unescape, spans.to_pylist()), pa.string())

    def concat_by_row(spans: pa.Array) -> pa.Array:
        return pc.binary_join(to_list_array(spans, spans_per_row), "")

    contents = codec.decode_all(to_list_array(ids, np.diff(starts, append=len(ids))))
    loss_texts = codec.decode_all(
        to_list_array(ids[mask], np.add.reduceat(mask, starts))
    )
    markers = pa.array(astuple(template)).take(ids[starts] - codec.size)
    turn_fields = unescape_all(contents[0::3]), unescape_all(contents[1::3])
    fields = {
        "turns": to_list_array(
            pa.StructArray.from_arrays(turn_fields, ["role", "text"]),
            spans_per_row // 3,
        ),
        "loss_text": concat_by_row(unescape_all(loss_texts)),
        "formatted_text": concat_by_row(
            pc.binary_join_element_wise(markers, contents, "")
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), fields)
