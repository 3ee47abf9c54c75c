"""Tests for PPM code lengths against a reference coder, and for predictions on held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from roadpace.llm.language import (
    fit_language_model,
    identify_languages,
    keep_known_languages,
)
from roadpace.llm.ppm import ContextTree, extract_byte_ngrams
from roadpace.llm.queries import predicted_languages
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted_by_id,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)

TRAINING_TEXTS = ["abracadabra", "", "a", "cadabra é abba"]


def build_context_tree(texts, order):
    ngrams, counts = np.unique(
        extract_byte_ngrams(pa.array(texts), order)[0], return_counts=True
    )
    return ContextTree(ngrams.astype(np.int64), counts, order)


def reference_bits(text, order):
    def iter_contexts(text):
        data = b"\xff" * order + text.encode()
        for pos in range(order, len(data)):
            yield [data[pos - depth : pos] for depth in range(order, -1, -1)], data[pos]

    context_counts = defaultdict(Counter)
    for contexts, symbol in (
        pair for sample in TRAINING_TEXTS for pair in iter_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][symbol] += 1
    for contexts, symbol in iter_contexts(text):
        probability, excluded = 1.0, set()
        for counts in filter(None, (context_counts[context] for context in contexts)):
            total = len(counts) + sum(
                n for other, n in counts.items() if other not in excluded
            )
            probability *= (counts[symbol] or len(counts)) / total
            if symbol in counts:
                break
            excluded |= counts.keys()
        else:
            probability /= 256 - len(excluded)
        yield -math.log2(probability)


@pytest.mark.parametrize("order", [0, 1, 3, 6])
@pytest.mark.parametrize("texts", [["abrada", "", "a", "zé cab🙂"], ["b"]])
def test_code_lengths_match_reference(order, texts):
    ngrams = extract_byte_ngrams(pa.array(texts), order)[0].astype(np.int64)
    expected = [bits for text in texts for bits in reference_bits(text, order)]
    assert build_context_tree(TRAINING_TEXTS, order).code_lengths(
        ngrams
    ) == pytest.approx(expected)


@pytest.mark.parametrize("context", [b"abr", b"zra", b"zzz"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert np.exp2(
        -build_context_tree(TRAINING_TEXTS, 3).code_lengths(ngrams)
    ).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def labelled(spark):
    langs = [*SYLLABLES] * 5
    texts = [make_prose(200, seed, lang) for seed, lang in enumerate(langs)]
    return make_documents_df(
        spark, [*texts, None, "", "unlabelled"], lang=[*langs, "xx", "xx", None]
    )


def test_pruned_model_handles_edge_case_texts(spark, labelled):
    model = fit_language_model(
        with_conflicting_columns(labelled, "gram", "count"), most_grams=900
    )
    texts = [
        None,
        "",
        "12 !?",
        make_prose(5, 90, "de"),
        make_prose(5, 90, "de"),
        make_prose(500_000, 91, "fr"),
    ]
    rows = collect_sorted_by_id(
        identify_languages(
            with_conflicting_columns(make_documents_df(spark, texts), "Score"), model
        )
    )
    assert [row["lang_pred"] for row in rows] == ["und"] * 3 + ["de", "de", "fr"]
    assert [row["score"] for row in rows] == pytest.approx([0, 0, 0, 1, 1, 1])
    assert list(model.trees) == ["de", "en", "fr"]


def test_breaks_ties_alphabetically(spark):
    docs = make_documents_df(spark, ["same", "same"], lang=["b", "a"])
    rows = collect_sorted_by_id(identify_languages(docs, fit_language_model(docs)))
    assert [(row["lang_pred"], row["score"]) for row in rows] == [("a", 0.5)] * 2


def test_predicts_undetermined_without_training_labels(spark, labelled):
    model = fit_language_model(labelled.limit(0))
    assert {
        row["lang_pred"]
        for row in collect_sorted_by_id(identify_languages(labelled, model))
    } == {"und"}
    assert identify_languages(labelled.limit(0), model).count() == 0
    assert keep_known_languages(labelled, model).count() == labelled.count() - 2


def test_filter_drops_unknown_scripts_and_fills_missing_labels(spark, labelled):
    texts = [
        make_prose(30, 70, "fr"),
        make_prose(30, 71, "en"),
        "Это совсем другой язык",
        "42",
        None,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, lang=[None] + ["en"] * 4), "score", "row"
    )
    rows = collect_sorted_by_id(
        keep_known_languages(docs, fit_language_model(labelled))
    )
    assert [(row["lang"], row["score"]) for row in rows] == [
        ("fr", "clash"),
        ("en", "clash"),
    ]


def test_held_out_accuracy_on_sample_corpus(spark, larger_dir):
    docs = spark.read.parquet(f"{larger_dir}/documents.parquet")
    rows = (
        predicted_languages(spark, larger_dir)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.93
