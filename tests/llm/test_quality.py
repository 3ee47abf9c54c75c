"""Test text signals against brute force and the label model against known accuracies and labels."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadpace.llm.quality import Rule, fit_label_model, score_quality, filter_by_quality
from roadpace.llm.queries import quality_verdicts
from roadpace.llm.text_signals import compute_text_signals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
    make_words,
)


def brute_force_quality_metrics(text):
    word_pattern = re.compile("[^\x20\x09-\x0d]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_top_word": max(Counter(words).values(), default=0),
    }


def test_signals_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "é# ", "\n", "a\t"], k=n % 90))
        for n in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "a " * 8, "a " * 9]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "N_WORDS", "record"
    )
    for text, row in zip(
        texts, collect_sorted_by_id(compute_text_signals(docs)), strict=True
    ):
        assert brute_force_quality_metrics(text or "").items() <= row.items()
        assert row["record"] == "clash"


def test_signals_handle_partition_with_only_blank_texts(spark):
    assert [
        row["n_words"]
        for row in collect_sorted_by_id(
            compute_text_signals(make_documents_df(spark, [None, " "]))
        )
    ] == [0, 0]


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.85, 0.75, 0.6]
    labels = np.where(rng.random(40_000) < 0.7, 1, -1)
    votes = {
        f"v{n}": np.where(rng.random(40_000) < accuracy, labels, -labels)
        * (rng.random(40_000) < 0.8)
        for n, accuracy in enumerate(accuracies)
    }
    rules = [Rule(name, f"{name} < 0", f"{name} > 0") for name in votes]
    model = fit_label_model(spark.createDataFrame(pa.table(votes)), rules)
    estimates = [*model.accuracies().values(), model.good_share]
    assert estimates == pytest.approx([*accuracies, 0.7], abs=0.02)


def test_base_rule_threshold_boundaries(spark):
    passage = make_words(15, 1)
    repetitive_texts = [
        " ".join([*passage, *make_words(n, 2), *passage]) for n in (70, 69)
    ]
    texts = [make_prose(19, 3), make_prose(20, 3), *repetitive_texts]
    signals_df = compute_text_signals(make_documents_df(spark, texts))
    rows = collect_sorted_by_id(score_quality(signals_df, fit_label_model(signals_df)))
    assert [row["base_failed"] for row in rows] == [True, False, False, True]
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_filter_drops_low_quality_docs_but_tolerates_one_negative_vote(spark):
    good_texts = [make_prose(80, n) for n in range(40)] + [
        make_prose(200, 50) + "\nSee above." * 3,
        make_prose(80, 0),
    ]
    # Synthetic, deliberately corrupted text.
    bad_texts = [
        "### ".join(make_words(80, 1)),
        " | ".join(make_words(80, 2)),
        "!! ".join(make_words(80, 3)).upper(),
    ]
    docs = make_documents_df(
        spark, [*good_texts, *bad_texts, None, ""], [None, *range(len(good_texts) + 4)]
    )
    docs = with_conflicting_columns(docs, "kept", "quality", "n_words", "row")
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted((row.text, row.kept) for row in filtered_df.collect()) == [
        (text, "clash") for text in sorted(good_texts)
    ]
    assert filter_by_quality(docs.limit(0)).count() == 0


def test_filter_keeps_all_docs_in_clean_corpus(spark):
    texts = [make_prose(20 + n, n) for n in range(300)] + [
        make_prose(200, 1) + "\nSee above." * 3
    ] * 3
    assert filter_by_quality(make_documents_df(spark, texts)).count() == len(texts)


def test_query_agrees_with_held_out_labels(spark, larger_dir):
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet").withColumnRenamed(
        "quality", "good"
    )
    rows = quality_verdicts(spark, larger_dir).join(labels, "doc_id").collect()
    assert (
        np.mean([row.kept == bool(row.good) for row in rows if not row.base_failed])
        > 0.98
    )
