"""A linear-chain conditional random field with two tags, outside and inside a span.

All texts in a batch are processed as a single chain that resets at each text boundary.
"""

import itertools
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillstar.llm.tasks import sizes_to_offsets

# A token is a run of letters, marks, digits and non-BMP characters, such as emoji.
TOKEN_CHARACTER = r"[\p{L}\p{M}\p{N}\x{10000}-\x{10FFFF}]"
# Features are the lowercased token and its prefixes, which cover inflected forms.
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
FEATURE_BITS = 20

BATCH_SIZE = 256
EPOCHS = 3
MIN_STEPS = 150
LEARNING_RATE = 0.5
L2_PENALTY = 0.5

_START_STATE = 2
_HASH_BASE = 0x9E3779B97F4A7C15
_CASE_FOLD_TABLE = np.array(
    [
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
        for character in map(chr, range(2**16))
    ],
    np.uint16,
)


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch: each token's text index, code point offsets and hashed features."""

    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray

    @property
    def is_first(self) -> np.ndarray:
        """Whether each token is the first in its text."""
        return np.diff(self.text_no, prepend=-1) > 0


def tokenize(texts: Sequence[str]) -> Tokens:
    """Tokenize the texts and compute token features from one rolling hash of the characters."""
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    folded = np.where(
        code_points < len(_CASE_FOLD_TABLE),
        _CASE_FOLD_TABLE.take(code_points, mode="clip"),
        code_points,
    )
    boundaries = np.flatnonzero(np.diff(folded > 0))
    start = boundaries[0::2].copy()
    end = boundaries[1::2].copy()

    rolling_hash = np.cumsum(folded * _powers(_HASH_BASE, len(code_points)))
    start_hash = rolling_hash[start]
    inv_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(code_points))[start]
    ends = [end, *(np.minimum(start + length, end) for length in PREFIX_LENGTHS)]
    hashes = np.array(
        [
            (rolling_hash[last] - start_hash) * inv_powers + kind
            for kind, last in enumerate(ends)
        ]
    )
    features = (hashes * np.uint64(_HASH_BASE) >> np.uint64(64 - FEATURE_BITS)).astype(
        np.int32
    )

    text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    text_no = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(start, text_offsets))
    )
    return Tokens(
        text_no, start - text_offsets[text_no], end - text_offsets[text_no], features
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@dataclass(frozen=True)
class SpanTagger:
    """A CRF with feature weights for *inside* and transitions from outside, inside and start."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each token is inside a span, given its full text."""
        return self.pair_marginals(tokens)[:, 1].sum(axis=0)

    def pair_marginals(self, tokens: Tokens) -> np.ndarray:
        """Return per-token joint probabilities of the previous (axis 0) and current tag (axis 1)."""
        transition_potentials = np.exp(self.transitions)[..., None]
        potentials = np.where(
            tokens.is_first,
            transition_potentials[_START_STATE],
            transition_potentials[:_START_STATE],
        )
        potentials[:, 1] *= np.exp(
            np.clip(self.weights[tokens.features].sum(axis=0), -30, 30)
        )
        forward, backward = _forward_backward(potentials)
        return _normalize(forward[:, None] * potentials * backward)


def _forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the forward message into each step and the backward message out of it.

    Adjacent potential matrices are multiplied and the half-length chain is solved recursively,
    which takes O(log n) depth and O(n) work for texts of any length.
    """
    num_steps = potentials.shape[-1]
    if num_steps <= 1:
        return np.ones((2, num_steps)), np.ones((2, num_steps))
    if num_steps % 2:
        potentials = np.dstack([potentials, np.eye(2)])
    left = potentials[..., 0::2]
    right = potentials[..., 1::2]
    forward, backward = np.empty((2, 2, potentials.shape[-1]))
    pair_fwd, pair_bwd = _forward_backward(
        _normalize(np.einsum("ijn,jkn->ikn", left, right))
    )
    forward[:, 0::2], forward[:, 1::2] = pair_fwd, _normalize(
        np.einsum("in,ijn->jn", pair_fwd, left)
    )
    backward[:, 1::2], backward[:, 0::2] = pair_bwd, _normalize(
        np.einsum("ijn,jn->in", right, pair_bwd)
    )
    return forward[:, :num_steps], backward[:, :num_steps]


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=tuple(range(values.ndim - 1)))


def fit(passages: Sequence[tuple[list[str], list[bool]]]) -> SpanTagger:
    """Maximize the conditional likelihood of pre-shuffled ``(tokens, tags)`` pairs with AdaGrad."""
    batches = [
        _labelled(passages[offset : offset + BATCH_SIZE])
        for offset in range(0, len(passages), BATCH_SIZE)
    ]
    tagger = SpanTagger(
        np.zeros(2**FEATURE_BITS, np.float32), np.array([[0.0, -4.0]] * 3)
    )
    feature_counts, weight_sq_grads, transition_sq_grads = *np.zeros(
        (2, 2**FEATURE_BITS)
    ), np.zeros((3, 2))
    for tokens, _ in batches:
        np.add.at(feature_counts, tokens.features.ravel(), 1.0)

    num_steps = max(MIN_STEPS, EPOCHS * len(batches))
    for tokens, tags in itertools.islice(itertools.cycle(batches), num_steps):
        is_first = tokens.is_first
        residuals = tagger.pair_marginals(tokens)
        residuals[np.roll(tags, 1), tags, np.arange(len(tags))] -= 1
        grad = np.vstack(
            [
                residuals[..., ~is_first].sum(axis=2),
                residuals[..., is_first].sum(axis=(0, 2)),
            ]
        )
        transition_sq_grads += grad**2
        tagger.transitions[:] -= LEARNING_RATE * grad / np.sqrt(1 + transition_sq_grads)

        feature_ids, inverse = np.unique(tokens.features.ravel(), return_inverse=True)
        grad = np.bincount(
            inverse, np.tile(residuals[:, 1].sum(axis=0), len(tokens.features))
        )
        grad = (
            grad
            + L2_PENALTY
            * tagger.weights[feature_ids]
            * np.bincount(inverse)
            / feature_counts[feature_ids]
        )
        weight_sq_grads[feature_ids] += grad**2
        tagger.weights[feature_ids] -= (
            LEARNING_RATE * grad / np.sqrt(1 + weight_sq_grads[feature_ids])
        )
    return tagger


def _labelled(
    passages: Sequence[tuple[list[str], list[bool]]],
) -> tuple[Tokens, np.ndarray]:
    """Retokenize labelled passages, propagating each input token's tag to its subtokens."""
    subtokens = tokenize([token for tokens, _ in passages for token in tokens])
    tags = np.array([tag for _, tags in passages for tag in tags], int)
    passage_no = np.repeat(
        np.arange(len(passages)), [len(tokens) for tokens, _ in passages]
    )
    tokens = Tokens(
        passage_no[subtokens.text_no],
        subtokens.start,
        subtokens.end,
        subtokens.features,
    )
    return tokens, tags[subtokens.text_no]
