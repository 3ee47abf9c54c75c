"""Tests for the pipeline from raw documents to packed sequences. The email address is synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roadpace.llm.inputs import SCHEMAS, WORD_TOKENIZER, get_tokenizer_path
from roadpace.session import materialize
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_prose,
    with_conflicting_columns,
    make_words,
)


def test_each_stage_processes_previous_stage_output(spark):
    texts = {n: make_prose(100, n, ("en", "de")[n % 2]) for n in range(20)}
    texts[18] += " Write to ada [at] example [dot] org today."
    texts[19] = make_prose(20_000, 19, "de")
    texts |= {20: texts[0].upper()[:6] + texts[0][6:] + " Thhe.", 21: texts[1]}
    texts |= {22: "### ".join(make_words(99, 1)), 24: "Thhe anly."}
    texts |= {30: None, 31: "", 32: "12 34"}
    rows = [(n, text, ("en", "de")[n % 2], None, None) for n, text in texts.items()]
    rows += [rows[2], (None, make_prose(100, 77), None, "web", 0)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["documents"]), "kept", "score", "pii"
    )
    expected_dtypes = docs.dtypes
    remaining_ids = [row["doc_id"] for row in collect_sorted_by_id(docs)]
    dropped_ids_by_stage = [[30, 31, 32], [22, 24], [2, 20, 21], []]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = materialize(stage(spark, docs, ""), name)
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert ([row["doc_id"] for row in collect_sorted_by_id(docs)], docs.dtypes) == (
            remaining_ids,
            expected_dtypes,
        ), name
    cleaned = collect_sorted_by_id(docs)
    assert cleaned[18]["text"].endswith("Write to [EMAIL] today.")
    assert all(
        row["n_chars"] == len(row["text"]) and row["kept"] == "clash" for row in cleaned
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").toArrow()
    packed = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])[
        "ids"
    ].to_pylist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected = [
        token for row in cleaned for token in (*tokenizer.encode(row["text"]).ids, 1)
    ]
    assert np.frombuffer(b"".join(packed), "<u4").tolist() == expected


@pytest.mark.parametrize(("position", "n_rows"), [*enumerate([0, 0, 2, 3, 3])])
def test_every_stage_handles_all_null_rows(spark, position, n_rows):
    rows = [(None,) * 5, (None,) * 5, (1, "", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMAS["documents"])
    assert len(corpus_pipeline.STAGES[position][1](spark, docs, "").collect()) == n_rows


def test_pipeline_handles_empty_input(spark, tmp_path):
    empty_df = spark.createDataFrame([], SCHEMAS["documents"])
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
