"""Tests that sequence packing places every token exactly once, with little padding."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from roadpace.llm.inputs import WORD_TOKENIZER, get_tokenizer_path
from roadpace.llm.packing import pack_documents, build_padded_sequences
from roadpace.llm.queries import packed_pieces
from roadpace.llm.word_tokens import make_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_prose,
    with_conflicting_columns,
)


def encode_texts(texts, name=WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack(blob):
    return np.frombuffer(blob, "<u4").tolist()


def check_sequence_lengths(pieces):
    """Assert that offsets are contiguous within each sequence and return the token counts."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


def pack(docs, **options):
    return pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER), **options)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_with_and_without_end_of_word_suffix(name):
    rng = random.Random(0)
    characters = [*map(chr, range(0x180)), *" aB.'s" * 60]
    random_texts = ["".join(rng.choices(characters, k=30)) for _ in range(2000)]
    texts = [*(text or "" for text in EDGE_CASE_TEXTS), *random_texts]
    encode = make_encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    assert list(map(unpack, encode(pa.array(texts)).to_pylist())) == encode_texts(
        texts, name
    )
    assert encode(pa.array([""])).to_pylist() == [b""]


def test_pieces_reconstruct_every_document(spark):
    texts = [*EDGE_CASE_TEXTS, *(make_prose(n % 70, n) for n in range(300))]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "ids", "start", "Offset", "leftover", "team"
    )
    pieces = collect_sorted_by_id(
        pack(docs, window=128, open_windows=4, most_padding=3, merged_partitions=2)
    )
    expected = [ids + [1] for ids in encode_texts(texts)]
    reconstructed = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(reconstructed[piece["doc_id"]])
        assert piece["doc_tokens"] == len(expected[piece["doc_id"]])
        reconstructed[piece["doc_id"]] += unpack(piece["ids"])
    assert reconstructed == dict(enumerate(expected))
    assert max(check_sequence_lengths(pieces)) == 128
    assert sum(length < 125 for length in check_sequence_lengths(pieces)) <= 2


def test_uses_best_fit_and_emits_fullest_sequence(spark):
    lengths = [5, 7, 2, 6, 4, 5]
    docs = make_documents_df(spark, ["a " * (n - 1) for n in lengths]).repartition(1)
    pieces = collect_sorted_by_id(
        pack(docs.sortWithinPartitions("doc_id"), window=10, open_windows=2)
    )
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append(piece["length"])
    assert sorted(sequences.values()) == [[5, 5], [6, 4], [7, 2]]


def test_splits_documents_just_over_half_a_window_to_avoid_padding(spark):
    pieces = collect_sorted_by_id(
        pack(make_documents_df(spark, ["a " * 32] * 64), window=64, most_padding=0)
    )
    assert check_sequence_lengths(pieces) == [64] * 33


def test_packs_documents_with_null_and_duplicate_ids(spark):
    pieces = collect_sorted_by_id(
        pack(make_documents_df(spark, ["a b", "a b", None, "c"], [7, 7, 7, None]))
    )
    actual = Counter((piece["doc_id"], piece["length"]) for piece in pieces)
    assert actual == {(7, 3): 2, (7, 1): 1, (None, 2): 1}


def test_handles_empty_input(spark):
    assert pack(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(("n_tokens", "padded"), [(4, 4), (5, 16)])
def test_pads_sequence_unless_length_is_power_of_two(spark, n_tokens, padded):
    text = "a " * (n_tokens - 1)
    (row,) = build_padded_sequences(
        pack(make_documents_df(spark, [text]), window=16), 16, pad_id=9
    ).collect()
    assert unpack(row.ids) == encode_texts([text])[0] + [1] + [9] * (padded - n_tokens)


def test_query_on_sample_corpus(spark, larger_dir):
    docs = pq.read_table(f"{larger_dir}/documents.parquet").to_pydict()
    expected = {
        doc_id: ids + [1]
        for doc_id, ids in zip(docs["doc_id"], encode_texts(docs["text"]))
    }
    pieces = collect_sorted_by_id(packed_pieces(spark, larger_dir))
    for piece in pieces:
        ids = expected[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(ids, "<u4"))
    assert (
        sum(check_sequence_lengths(pieces))
        == sum(map(len, expected.values()))
        > 0.99 * 2048 * len(check_sequence_lengths(pieces))
    )
