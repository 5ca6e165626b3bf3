"""Byte-pair encoding and decoding with the vocabulary of a byte-level ``tokenizer.json``.

Token ids and decoded text match the ``tokenizers`` library without added special tokens,
truncation or padding. Encoding is a narrow transformation and requires no shuffle.
"""

import codecs
import json
import re
from array import array
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.llm.expressions import quote_identifier, text_or_empty
from tillstar.llm.tasks import (
    CACHED_WORDS,
    WordCache,
    to_list_array,
    map_slices,
    cache_per_worker,
    read_tokenizer,
)

# The vocabulary maps printable bytes to themselves and the rest to characters starting at U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_NON_PRINTABLE_BYTES = sorted({*range(0x100)} - _PRINTABLE_BYTES)
_BYTE_ALPHABET = "".join(
    chr(b if b in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(b))
    for b in range(0x100)
)
# Latin letters followed by punctuation. Covers most words and is stable across Unicode versions.
_PLAIN_WORD = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@]*)")
_WORD_START = re.compile(r"(?= \S)")
# Encoding this word by word must give the same ids as using the library's pre-tokenizer.
_PROBE_TEXT = "An  Éclair?! isn't\n 1,5"
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class BytePairTokenizer:
    """Column functions for one tokenizer file, each of which takes a column name.

    They read no other column and preserve all rows, including duplicates. Null text is treated as
    empty and produces no ids. Text is never truncated, regardless of text or word length.
    """

    def __init__(
        self, spark: SparkSession, path: str, cached_words: int = CACHED_WORDS
    ):
        definition = read_tokenizer(path).decode()
        self._codec = cache_per_worker(
            spark, Codec, validate_definition(definition), cached_words
        )

    def encode(self, text_col: str) -> Column:
        """Encode text as token ids, mapping special token strings to their special ids."""
        get_codec = self._codec
        texts = F.expr(text_or_empty(text_col))
        return map_slices(
            lambda batch: get_codec().encode_all(batch), texts, "array<int>"
        )

    def decode(self, ids_col: str) -> Column:
        """Decode token ids to text, including special tokens and skipping null or unknown ids."""
        get_codec = self._codec
        id_lists = F.expr(f"coalesce({quote_identifier(ids_col)}, array())")
        return map_slices(
            lambda batch: get_codec().decode_all(batch), id_lists, "string"
        )

    def round_trip(self, text_col: str) -> Column:
        """Return a struct of ``token_ids`` and their ``decoded`` text, using one Python UDF."""
        get_codec = self._codec

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode_all(texts)
            fields = {"token_ids": ids, "decoded": get_codec().decode_all(ids)}
            return pa.StructArray.from_arrays(fields.values(), fields)

        return_type = "token_ids array<int>, decoded string"
        return map_slices(
            encode_and_decode, F.expr(text_or_empty(text_col)), return_type
        )


def validate_definition(definition: str) -> str:
    """Return the tokenizer definition, or raise ``ValueError`` if ``Codec`` does not support it."""
    spec = json.loads(definition)
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_stage = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        spec["model"].get("type") != "BPE"
        or any(spec["model"].get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
        or last_stage.get("type") != "ByteLevel"
        or last_stage["add_prefix_space"]
        or (spec["decoder"] or last_stage)["type"] != "ByteLevel"
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return definition


def merge(
    symbols: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Apply BPE merges in O(n log n), lowest rank first with ties broken left to right.

    ``ranks[left][right]`` is a pair's rank and ``merged_ids[rank]`` its id. The symbols form a
    doubly linked list, where the sentinel -1 has no merges and marks removed nodes and both ends.
    Each heap entry packs a rank and a position into one integer. Entries invalidated by an adjacent
    merge are deleted lazily: they stay in the heap and are skipped when popped.
    """
    size = len(symbols) + 1
    heap = [
        ranks[left][right] * size + pos
        for pos, (left, right) in enumerate(pairwise(symbols))
        if right in ranks[left]
    ]
    heapify(heap)
    symbols, prev_pos, next_pos = (
        [*symbols, -1],
        [*range(-1, size)],
        [*range(1, size + 1)],
    )
    while heap:
        rank, pos = divmod(heappop(heap), size)
        removed_pos = next_pos[pos]
        if ranks[symbols[pos]].get(symbols[removed_pos]) != rank:
            continue
        symbols[pos] = symbol = merged_ids[rank]
        symbols[removed_pos] = -1
        left, right = prev_pos[pos], next_pos[removed_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := ranks[symbols[left]].get(symbol)) is not None:
            heappush(heap, rank * size + left)
        if (rank := ranks[symbol].get(symbols[right])) is not None:
            heappush(heap, rank * size + pos)
    return [symbol for symbol in symbols if symbol >= 0]


class Codec:
    """Per-worker BPE lookup tables and caches. Ids are packed as int32 for fast concatenation."""

    def __init__(self, definition: str, cached_words: int = CACHED_WORDS):
        spec = json.loads(definition)
        self._ids = vocab = spec["model"]["vocab"]
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.size = max([*vocab.values(), *self._specials.values()]) + 1
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._word_end = spec["model"].get("end_of_word_suffix") or ""
        self._ranks = [{} for _ in range(self.size + 1)]
        self._merged = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._ranks[vocab[left]][vocab[right]] = rank
            self._merged.append(vocab[left + right])

        # Delegate normalizing and splitting unusual words to the library, to use its Unicode data.
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._fold = str.lower if self._normalize("A") == "a" else str
        self._drops_spaces = not self._pieces(" ")
        self._cache = WordCache(self._word_ids, cached_words)
        if self.encode_ordinary(_PROBE_TEXT) != b"".join(
            map(self._piece_ids, self._pieces(_PROBE_TEXT))
        ):
            raise ValueError(
                "only tokenizers that split at spaces and punctuation are supported"
            )

        # Without a decoder, the library joins the raw vocabulary strings with spaces.
        self._separator = b"" if spec["decoder"] else b" "
        byte_decoder = {ord(char): byte for byte, char in enumerate(_BYTE_ALPHABET)}
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (vocab | self._specials).items()
        }
        if spec["decoder"]:
            ordinary_tokens = vocab.keys() - self._specials.keys()
            id_to_bytes |= {
                vocab[token]: token.translate(byte_decoder).encode("latin-1")
                for token in ordinary_tokens
            }
        self._strings = pa.array(
            map(id_to_bytes.get, range(self.size + 1)), pa.binary()
        )

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts as token ids, recognizing special tokens."""
        packed = []
        for text in texts.to_pylist():
            parts = self._special.split(text)
            parts[0::2] = map(self.encode_ordinary, parts[0::2])
            parts[1::2] = (array("i", [self._specials[part]]) for part in parts[1::2])
            packed.append(b"".join(parts))
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(
            ids, [len(row_bytes) // ids.itemsize for row_bytes in packed]
        )

    def encode_ordinary(self, text: str) -> bytes:
        """Encode text as packed ids, treating special token strings as ordinary text."""
        words = text.split(" ") if self._drops_spaces else _WORD_START.split(text)
        return self._cache.joined(words)

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids by concatenating its vocabulary strings."""
        flat_ids = ids.flatten().fill_null(self.size).to_numpy()
        tokens = self._strings.take(
            np.where((flat_ids < 0) | (flat_ids > self.size), self.size, flat_ids)
        )
        row_indices = np.repeat(np.arange(len(ids)), ids.value_lengths())
        valid_counts = np.bincount(
            row_indices[np.asarray(tokens.is_valid())], minlength=len(ids)
        )
        joined = pc.binary_join(
            to_list_array(tokens.drop_null(), valid_counts), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _word_ids(self, word: str) -> bytes:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return b"".join(map(self._piece_ids, self._pieces(word)))
        if (letters := self._fold(match[1])) != word:
            return self._cache[letters] + self._cache[match[2]]
        return self._piece_ids(
            codecs.charmap_decode(word.encode(), "strict", _BYTE_ALPHABET)[0]
        )

    def _pieces(self, word: str) -> list[str]:
        return [piece for piece, _ in self._split(self._normalize(word))]

    def _piece_ids(self, piece: str) -> bytes:
        symbols = list(
            map(self._ids.__getitem__, [*piece[:-1], piece[-1] + self._word_end])
        )
        return array("i", merge(symbols, self._ranks, self._merged)).tobytes()
