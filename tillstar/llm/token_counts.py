"""Exact token counts for every prefix of a text, using a SentencePiece BPE model.

Truncating a text can change earlier tokens, so prefix counts cannot be derived from a single
encoding. However, a token sequence is the encoding of its text if and only if every adjacent pair
is the encoding of its own text. This allows dynamic programming: each prefix ends in the unique
token that can follow the last token of the shorter prefix preceding it, and has one more token
than that prefix. Once the counts are stored, finding the longest prefix within any token budget
is a SQL lookup. No shuffle is required.
"""

import operator
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillstar.llm.expressions import let, quote_identifier, text_or_empty
from tillstar.llm.tasks import (
    WordCache,
    to_list_array,
    map_slices,
    cache_per_worker,
    read_tokenizer,
)

# Per-worker cache sizes for per-word count deltas and token pair compatibility checks.
CACHED_WORDS = 600_000
CACHED_PAIRS = 2**18

# SentencePiece's whitespace marker. It is treated as a space when it occurs in input text.
_SPACE = "▁"
_WORD = re.compile(" +[^ ]*")
# Models that normalize text or lack byte fallback give a different token count for this text.
_PROBE_TEXT = " Two  ﬁne\tＡ\u0301 \U00013000\U00013001\n "


def with_prefix_counts(
    docs: DataFrame, model_path: str, text: str = "text"
) -> DataFrame:
    """Add or replace ``prefix_tokens``, where index i is the token count of the first i code points.

    BOS and EOS tokens are not counted, and special token strings are treated as plain text. Null
    text is treated as empty and yields ``[0]``. Long texts are counted in full. All rows, including
    duplicates, are preserved with their other columns unchanged.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, PrefixCounter, read_tokenizer(model_path)
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        counts = list(map(get_counter().prefix_counts, texts.to_pylist()))
        return to_list_array(np.concatenate(counts), list(map(len, counts)))

    counts = map_slices(count_batch, F.expr(text_or_empty(text)), "array<int>")
    return docs.withColumn("prefix_tokens", counts)


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return F.expr("bigint(element_at(prefix_tokens, -1))")


def max_prefix_length(budget: int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens.

    Binary search does not apply because a longer prefix can have fewer tokens than a shorter one.
    """
    scan_sql = (
        f"array_max(transform(counts, (tokens, at) -> if(tokens <= {budget:d}, at, 0)))"
    )
    length_sql = (
        f"if(element_at(counts, -1) <= {budget:d}, size(counts) - 1, {scan_sql})"
    )
    return F.expr(let(length_sql, counts="prefix_tokens"))


def truncated(budget: int, text: str = "text") -> Column:
    """Return the longest prefix of the text with at most ``budget`` tokens, preserving nulls."""
    return F.left(F.col(quote_identifier(text)), max_prefix_length(budget))


class PrefixCounter:
    """Prefix token counter that holds a worker's vocabulary and caches."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_byte,
            processor.is_unknown,
            processor.is_unused,
        )
        self._scores = {
            processor.id_to_piece(token_id).replace(_SPACE, " "): processor.get_score(
                token_id
            )
            for token_id in range(processor.get_piece_size())
            if not any(is_reserved(token_id) for is_reserved in reserved_checks)
        }
        self._tokens = ahocorasick.Automaton()
        for token in self._scores:
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        self._cache = WordCache(self._steps, CACHED_WORDS)
        self._may_follow = lru_cache(CACHED_PAIRS)(self._stay_apart)

        probe = _PROBE_TEXT + "".join(
            token for token, score in self._scores.items() if score == 0
        )
        has_cross_word_tokens = any(" " in token.lstrip(" ") for token in self._scores)
        if has_cross_word_tokens or self.prefix_counts(probe)[-1] != len(
            processor.encode(probe)
        ):
            raise ValueError(
                "the model must be BPE, with byte fallback and no normalization"
            )

    def prefix_counts(self, text: str) -> np.ndarray:
        """Return the token count of every prefix of ``text``.

        Tokens never span words, so count deltas are computed per word and cumulatively summed.
        """
        words = _WORD.findall(" " + text.replace(_SPACE, " "))
        deltas = self._cache.joined(words)
        counts = np.cumsum(np.frombuffer(deltas, np.int16), dtype=np.int32)
        # The model prepends a space only to non-empty text, so the empty prefix has no tokens.
        counts[0] = 0
        return counts

    def _steps(self, word: str) -> bytes:
        """Return the token count delta for each character of ``word``, packed as int16."""
        counts = [0]
        last_tokens = [""]
        position = 0
        may_follow = self._may_follow
        # Matches are ordered by end index, longest first. The trailing space is a sentinel that
        # flushes any remaining out-of-vocabulary characters.
        for end_index, token in self._tokens.iter(word + " "):
            if end_index < position:
                continue
            while position < end_index:
                counts.append(counts[-1] + len(word[position].encode()))
                last_tokens.append("")
                position += 1
            if may_follow(last_tokens[-len(token)], token):
                counts.append(counts[-len(token)] + 1)
                last_tokens.append(token)
                position += 1
        return array(
            "h", map(operator.sub, counts[1 : len(word) + 1], counts)
        ).tobytes()

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check if BPE merges on ``left + right``, highest score first, yield the same tokens."""
        symbols, scores = list(left + right), self._scores
        while pairs := [
            (-scores[pair], i)
            for i, pair in enumerate(map(operator.add, symbols, symbols[1:]))
            if pair in scores
        ]:
            _, i = min(pairs)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([left, right] if left else [right])
