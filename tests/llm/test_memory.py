"""Tests for corpus operator memory usage outside the executor heap. All texts are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

import corpus_pipeline
from roadpace.llm.batches import MEGABYTE, with_memory_release
from roadpace.llm.language import _predict, fit_language_model
from tests.llm.corpus import make_documents_df, make_prose


def test_prediction_peak_memory_is_small_multiple_of_input_size(spark):
    text = make_prose(1_000, 1)
    model = fit_language_model(make_documents_df(spark, [text], lang=["en"]))
    texts = pa.array([text] * (3 * MEGABYTE // len(text)))
    (single_prediction,) = _predict(texts[:1], model).to_pylist()
    tracemalloc.start()
    try:
        batch_predictions = _predict(texts, model)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert batch_predictions.to_pylist() == [single_prediction] * len(texts)
    assert peak_bytes < 6 * texts.nbytes


def test_releases_memory_before_and_after_task(monkeypatch):
    events = []
    monkeypatch.setattr(
        "roadpace.llm.batches._release_memory", lambda: events.append("release")
    )
    for result in with_memory_release(iter(["first", "second"])):
        events.append(result)
    assert events == ["release", "first", "second", "release"]


@pytest.mark.parametrize(("chosen", "expected"), [(None, "8m"), ("32m", "32m")])
def test_stages_limit_arrow_batch_size_unless_already_configured(
    spark, chosen, expected
):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(config_key)
    if chosen:
        spark.conf.set(config_key, chosen)
    try:
        corpus_pipeline.pack_sequences(spark, make_documents_df(spark, ["one"]), "")
        assert spark.conf.get(config_key, None) == expected
    finally:
        spark.conf.unset(config_key)
