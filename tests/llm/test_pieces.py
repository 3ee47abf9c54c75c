"""Tests for encoding and decoding, using the sentencepiece library as the reference."""

from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from sentencepiece import SentencePieceProcessor

from roadpace.llm.batches import WordCache
from roadpace.llm.inputs import PIECE_MODEL, get_tokenizer_path
from roadpace.llm.pieces import build_chunk_table, decode_pieces, encode_pieces
from roadpace.llm.queries import piece_round_trip
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path(PIECE_MODEL)


def reference_round_trips(model, texts):
    processor = SentencePieceProcessor(model_file=model)
    encoded = [
        processor.encode(text or "", add_bos=True, add_eos=True) for text in texts
    ]
    return [(np.array(ids, "<u4").tobytes(), processor.decode(ids)) for ids in encoded]


@pytest.mark.parametrize("most_chunks", [0, 100, 400_000])
def test_edge_cases_match_reference_for_any_chunk_table_size(spark, model, most_chunks):
    docs = make_documents_df(
        spark, EDGE_CASE_TEXTS, [*range(len(EDGE_CASE_TEXTS) - 1), None]
    )
    docs = with_conflicting_columns(docs, "ids", "decoded", "chunk", "count")
    rows = collect_sorted_by_id(
        decode_pieces(encode_pieces(docs, model, most_chunks=most_chunks), model)
    )
    assert [(row["ids"], row["decoded"]) for row in rows] == reference_round_trips(
        model, EDGE_CASE_TEXTS
    )


def test_chunk_table_has_one_row_per_distinct_chunk(spark, model):
    chunk_table = build_chunk_table(
        make_documents_df(spark, ["to be  or", "to\nbe to ", None]), model
    )
    expected = [("▁to", 2), ("▁be", 1), ("▁▁or", 1), ("▁to\nbe", 1), ("▁", 1)]
    assert_rows_equal(chunk_table.select("chunk", "count"), expected)


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, capacity=2)
    for words in (["a", "bb", "a"], ["bb", "ccc", "a", "ccc"], ["ccc"], []):
        assert cache.look_up(pa.array(words, pa.string())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_rejects_model_with_pieces_crossing_word_boundaries(spark, model, tmp_path):
    invalid_model = tmp_path / "crossing.model"
    # These protocol buffer bytes add one piece.
    invalid_model.write_bytes(
        Path(model).read_bytes() + b"\n\x07\n\x05" + "a▁b".encode()
    )
    with pytest.raises(ValueError, match="crosses"):
        encode_pieces(make_documents_df(spark, ["a b"]), str(invalid_model))


def test_handles_empty_input(spark, model):
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_query_on_sample_corpus(spark, model, sample_dir):
    docs = collect_sorted_by_id(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    expected = [
        (
            doc["doc_id"],
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc, (ids, text) in zip(
            docs, reference_round_trips(model, [doc["text"] for doc in docs])
        )
    ]
    assert_rows_equal(piece_round_trip(spark, sample_dir), expected)
