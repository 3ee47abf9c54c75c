"""Byte-level prediction by partial matching (PPM) with escape method C, exclusion and fixed counts.

An *n-gram* is a byte and the ``order`` bytes before it, packed into one integer in big-endian
order. See Cleary and Witten (1984) for the model and Moffat (1990) for the escape method.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadpace.llm.batches import flatten_bytes

# Maximum context length whose n-grams fit in a signed 64-bit integer.
MAX_ORDER = 6


def extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, and the offsets of the texts.

    Each text is left-padded with 0xFF, which never occurs in UTF-8.
    """
    data, offsets = flatten_bytes(texts)
    ngrams = np.zeros(len(data), np.uint32 if order < 4 else np.int64)
    for lag in range(min(order, len(data)), -1, -1):
        ngrams <<= 8
        ngrams[lag:] |= data[: len(data) - lag]
    for prefix_length in range(1, order + 1):
        indices = offsets[:-1][np.diff(offsets) >= prefix_length] + prefix_length - 1
        ngrams[indices] |= _mask(order + 1) ^ _mask(prefix_length)
    return ngrams, offsets


class _Level(NamedTuple):
    """The nodes at one depth of a context tree, with counts of the bytes that follow them."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    n_symbols: np.ndarray
    # Total count of each node's symbols in its parent, where they are excluded after an escape.
    excluded: np.ndarray


class ContextTree:
    """PPM context tree of depth ``order`` for one language, built from its n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_Level] = []
        for depth in range(order + 1):
            suffixes, suffix_idx = np.unique(
                ngrams & _mask(depth + 1), return_inverse=True
            )
            suffix_counts = np.bincount(suffix_idx, counts)
            contexts, nodes = np.unique(suffixes >> 8, return_inverse=True)
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, suffixes & _mask(depth))
                ]
            else:
                parent_counts = np.ones(len(suffixes))
            sums = (
                np.bincount(nodes, weights)
                for weights in (suffix_counts, None, parent_counts)
            )
            self._levels.append(_Level(suffixes, suffix_counts, contexts, *sums))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte.

        This includes the cost of escaping to the longest context in which the byte was observed.
        """
        probability = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            nodes, has_context = _search_sorted(
                level.contexts, (ngrams[pending] >> 8) & _mask(depth)
            )
            matched = pending[has_context]
            nodes = nodes[has_context]
            ngram_idx, has_symbol = _search_sorted(
                level.grams, ngrams[matched] & _mask(depth + 1)
            )
            weight = np.where(
                has_symbol, level.counts[ngram_idx], level.n_symbols[nodes]
            )
            total_weight = (
                level.totals[nodes] - excluded[matched] + level.n_symbols[nodes]
            )
            probability[matched] *= weight / total_weight
            excluded[matched] = level.excluded[nodes]
            pending = np.concatenate([pending[~has_context], matched[~has_symbol]])
        probability[pending] /= 256 - excluded[pending]
        return -np.log2(probability)


def _mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
