"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from roadpace.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from roadpace.llm.queries import NEAR_COPIES_SQL, near_copies
from roadpace.llm.shingles import SimilarityConfig, compare_sketches, sketch_texts
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    make_words,
)


def brute_force_duplicate_groups(texts, width):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            min_id, max_id = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingles[n]), group_ids[n], n == group_ids[n])
        for n in range(len(texts))
    ]


def apply_random_edits(original, n_edits, seed):
    rng, edited = random.Random(seed), list(original)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.random()}"
    return " ".join(edited)


def make_edge_case_corpus():
    """Build variants around the threshold, a transitive chain, shared text and boundary pairs."""
    original = make_words(120, 1)
    passage = make_words(60, 2)
    chain_words = make_words(500, 3)
    variants = [apply_random_edits(original, n % 6, n) for n in range(150)]
    shared_prefix = [
        " ".join(passage + make_words(4 + n % 40, 100 + n)) for n in range(150)
    ]
    chain = [" ".join(chain_words[i : i + 100]) for i in range(0, 400, 10)]
    boundary_pairs = [
        " ".join(make_words(103, seed)[:n])
        for seed, cutoff in ((4, 83), (5, 82))
        for n in (103, cutoff)
    ]
    normalization_cases = ["One Two", "one  two", "one two three", "É a b c", "é a b c"]
    texts = [
        *variants,
        *shared_prefix,
        *chain,
        *boundary_pairs,
        *normalization_cases,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        None,
    ]
    return random.Random(0).sample(texts, len(texts))


@pytest.mark.parametrize(("block", "most_broadcast"), [(16, 0), (1000, 1000)])
def test_groups_match_brute_force(spark, many_partitions, block, most_broadcast):
    texts = make_edge_case_corpus()
    actual = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(4), block, most_broadcast
    )
    assert_rows_equal(actual, brute_force_duplicate_groups(texts, 4))


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = (" ".join(make_words(60, seed)) for seed in range(4))
    rows = [
        (5, a),
        (None, a),
        (3, a + " x"),
        (3, b),
        (7, c),
        (7, c),
        (None, d),
        (8, None),
        (9, ""),
    ]
    docs = make_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(docs, "key", "kept", "node")
    )
    expected = [(3, a + " x"), (3, b), (7, c), (None, d), (8, None), (9, "")]
    assert_rows_equal(
        deduplicated, [(*row, "clash", "clash", "clash") for row in expected]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(("shift", "passing"), [(100, 1), (700, 0)])
def test_union_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs(
    shift, passing
):
    word_lists = [make_words(1700, seed) for seed in range(200)]
    texts = [" ".join(words[i : i + 904]) for words in word_lists for i in (0, shift)]
    config = SimilarityConfig(sketch_size=64)
    left_indices = np.arange(0, 400, 2)
    sketches = sketch_texts(pa.array(texts), config).field("sketch")
    matches = compare_sketches(
        sketches, left_indices, left_indices + 1, 64, config.least_shared()
    )
    assert matches.mean() == passing


def test_rejects_sketch_size_too_small_for_false_negative_rate():
    with pytest.raises(ValueError, match="miss_chance"):
        SimilarityConfig(sketch_size=8)


def test_query_matches_reference_sql(spark, larger_dir):
    assert_matches_sql(near_copies(spark, larger_dir), NEAR_COPIES_SQL, larger_dir)
