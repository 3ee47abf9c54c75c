"""Test token counts against the SentencePiece and Hugging Face Tokenizers unigram models."""

from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from roadpace.llm.inputs import PIECE_MODEL, get_tokenizer_path
from roadpace.llm.queries import unigram_token_counts
from roadpace.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
    make_words,
)


def build_reference_model(scores, byte_fallback):
    min_score = min(scores.values())
    special_pieces = ["\x00unknown", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*((piece, min_score) for piece in special_pieces), *scores.items()],
        0,
        byte_fallback,
    )


def reference_token_counts(texts):
    processor = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    scores = {
        processor.id_to_piece(n): processor.get_score(n)
        for n in range(259, processor.vocab_size())
    }
    model = build_reference_model(scores, byte_fallback=True)
    return [len(model.tokenize(processor.normalize(text or ""))) for text in texts]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.text("aaabbé🙂", max_size=16),
    st.booleans(),
)
def test_counts_match_reference_with_ties_and_unknown_characters(
    scores, word, byte_fallback
):
    expected = len(build_reference_model(scores, byte_fallback).tokenize(word))
    assert UnigramCounter(scores, byte_fallback).count(word) == expected


def test_tie_break_prefers_longer_last_piece():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


def test_per_word_token_counts_match_sentencepiece():
    # The appended protobuf bytes set the model type to unigram.
    model_proto = (
        Path(get_tokenizer_path(PIECE_MODEL)).read_bytes() + b"\x12\x02\x18\x01"
    )
    processor = SentencePieceProcessor(model_proto=model_proto)
    counter = UnigramCounter.of_model(processor)
    for word in make_words(2000, 0):
        assert counter.count(processor.normalize(word)) == len(processor.encode(word))


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, EDGE_CASE_TEXTS, [*range(len(EDGE_CASE_TEXTS) - 1), None]
        ),
        "n_tokens",
    )
    counts_df = count_tokens(docs, get_tokenizer_path(PIECE_MODEL))
    assert [
        row["n_tokens"] for row in collect_sorted_by_id(counts_df)
    ] == reference_token_counts(EDGE_CASE_TEXTS)
    assert count_tokens(docs.limit(0), get_tokenizer_path(PIECE_MODEL)).count() == 0


def test_query_matches_reference_on_sample_corpus(spark, sample_dir):
    texts = [
        row["text"]
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{sample_dir}/documents.parquet")
        )
    ]
    counts = [
        row["n_tokens"]
        for row in collect_sorted_by_id(unigram_token_counts(spark, sample_dir))
    ]
    assert counts == reference_token_counts(texts)
