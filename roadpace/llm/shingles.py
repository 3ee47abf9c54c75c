"""Task-local operations on word shingle sets and their bottom-k sketches.

A set is a list of 64-bit shingle hashes in ascending order, and its sketch is the first k hashes.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash

from roadpace.llm.batches import (
    lengths_to_offsets,
    sum_lists,
    parent_indices,
    split_words,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PAIRS_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch accuracy settings for near-duplicate detection.

    Two texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. ``miss_chance`` bounds the sketches' false negative rate.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 1 and 100"
            )
        if not self.least_shared():
            raise ValueError("sketches of this size cannot keep to miss_chance")

    def least_shared(self) -> int:
        """Return the minimum overlap required among the k smallest hashes of a pair's union.

        Those hashes are a sample of the union, so the count has at worst a binomial lower tail.
        """
        k, p = self.sketch_size, self.percent / 100
        pmf = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1))
        return sum(tail <= self.miss_chance for tail in accumulate(pmf))


def shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's shingle set, lowercasing ASCII letters only.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(bytes.lower, vocab)), np.uint64
    )
    # Zero-pad after each text so shingles do not cross text boundaries.
    text_indices = parent_indices(offsets)
    positions = np.arange(len(words)) + text_indices * width
    padded = np.zeros(len(words) + (len(texts) + 1) * width, np.uint64)
    padded[positions] = word_hashes[encoded.indices.to_numpy()]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for step in range(width):
        hashes ^= hashes >> np.uint64(29)
        hashes += padded[step : step - width]
        hashes *= _HASH_MULTIPLIER
    hashes = hashes.view(np.int64)
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = offsets[:-1] + np.arange(len(texts)) * width
    sorted_hashes = np.concatenate(
        [np.sort(hashes[i : i + n]) for i, n in zip(starts, n_shingles)]
    )
    offsets = lengths_to_offsets(n_shingles)
    is_new = np.ones(len(sorted_hashes) + 1, bool)
    is_new[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    is_new[offsets] = True
    is_new = is_new[:-1]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(sum_lists(is_new, offsets)), sorted_hashes[is_new]
    )


def sketch_texts(texts: pa.Array, likeness: SimilarityConfig) -> pa.Array:
    """Return ``n_shingles``, a 128-bit shingle set ``fingerprint`` and a ``sketch`` per text."""
    sets = shingle_sets(texts, likeness.shingle_words)
    values, offsets = _flatten_sets(sets)
    sketch_offsets = lengths_to_offsets(
        np.minimum(np.diff(offsets), likeness.sketch_size)
    )
    bottom_k = values[
        np.arange(sketch_offsets[-1])
        + (offsets - sketch_offsets)[parent_indices(sketch_offsets)]
    ]
    fields = {
        "n_shingles": np.diff(offsets),
        "fingerprint": pa.array(
            map(xxhash.xxh3_128_digest, np.split(values, offsets[1:-1]))
        ),
        "sketch": pa.ListArray.from_arrays(sketch_offsets, bottom_k),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def compare_sketches(
    sketches: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
    sketch_size: int,
    min_shared: int,
) -> np.ndarray:
    """Return a mask of the sketch pairs that share enough of their union's smallest hashes."""
    values, offsets = _flatten_sets(sketches)
    _, ranks = np.unique(values, return_inverse=True)
    sentinel = len(ranks)
    rows = parent_indices(offsets)
    padded = np.full((len(sketches), sketch_size), sentinel, np.int32)
    padded[rows, np.arange(len(ranks)) - offsets[rows]] = ranks
    is_similar = np.zeros(len(left), bool)
    for start in range(0, len(left), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        merged = np.sort(np.hstack([padded[left[batch]], padded[right[batch]]]))
        is_dup = np.diff(merged, prepend=np.int32(-1)) == 0
        sampled = (merged != sentinel) & (
            np.cumsum(~is_dup, axis=1, dtype=np.int32) <= sketch_size
        )
        n_shared = (sampled & is_dup).sum(axis=1)
        n_union = (sampled & ~is_dup).sum(axis=1)
        is_similar[batch] = n_shared * sketch_size >= min_shared * n_union
    return is_similar


def build_overlap_matrix(lists: pa.Array) -> np.ndarray:
    """Return a square boolean matrix indicating which pairs of lists share a value."""
    values, offsets = _flatten_sets(lists)
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = counts > 1
    incidence = np.zeros((len(lists), shared.sum()), np.float32)
    incidence[
        parent_indices(offsets)[shared[codes]],
        (np.cumsum(shared) - 1)[codes[shared[codes]]],
    ] = 1
    return incidence @ incidence.T > 0


def cluster_by_exact_jaccard(
    sets: pa.Array, candidates: list[np.ndarray], percent: int
) -> np.ndarray:
    """Link sets to their candidates by exact Jaccard similarity; return a component label per set.

    Each label is the index of a set in that connected component. Pairs that are already connected
    are skipped, so a clique takes linear time.
    """
    values, offsets = _flatten_sets(sets)
    encoded = pa.array(values).dictionary_encode()
    members = np.split(encoded.indices.to_numpy(), offsets[1:-1])
    sizes = np.diff(offsets)
    in_current = np.zeros(len(encoded.dictionary), bool)
    labels = np.arange(len(sets))
    for current, others in enumerate(candidates):
        others = others[labels[others] != labels[current]]
        if len(others):
            in_current[members[current]] = True
            other_members = np.concatenate([members[other] for other in others])
            overlap = sum_lists(
                in_current[other_members], lengths_to_offsets(sizes[others])
            )
            in_current[members[current]] = False
            matches = others[
                100 * overlap >= percent * (sizes[current] + sizes[others] - overlap)
            ]
            should_merge = np.zeros(len(sets), bool)
            should_merge[labels[matches]] = True
            labels[should_merge[labels]] = labels[current]
    return labels


def _flatten_sets(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    offsets = sets.offsets.to_numpy().astype(np.int64)
    return sets.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]
