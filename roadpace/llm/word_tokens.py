"""Encode texts with a ``tokenizers`` file, producing exactly the same ids as that library.

The library spends most of its time on normalisation and pre-tokenization. With the configuration
below, both results are known for simple words, so BPE merges run once per distinct stem per task.
"""

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from roadpace.llm.batches import (
    Kernel,
    WordCache,
    to_binary_array,
    lengths_to_offsets,
    concat_blobs,
    slice_by_bytes,
    split_words,
)
from roadpace.llm.token_ids import ID_TYPE, pack_token_ids

# Pipeline for end-of-word BPE: lowercase, drop whitespace, and split letters from punctuation.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKENIZER_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORD_END = "</w>"
# A simple word is a stem made of _LETTERS followed by zero or more _PUNCTUATION characters.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '.,;:!?")]#$%&*-'
_BYTES_PER_CALL = 1 << 14


def make_encoder(tokenizer_json: str) -> Kernel:
    """Build a per-task kernel that encodes texts as token id blobs, adding no special tokens."""
    # Disable parallelism by default because each task has a single core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _uses_end_of_word_suffix(json.loads(tokenizer_json)):
        return _WordEncoder(tokenizer)
    return lambda texts: _encode_texts(tokenizer, texts)


def _uses_end_of_word_suffix(config: dict) -> bool:
    simple_chars = set(_LETTERS + _PUNCTUATION)
    added = [set(token["content"]) for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and all(
            chars - simple_chars and chars.isdisjoint(string.whitespace)
            for chars in added
        )
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encoded = [pack_token_ids([])]
    for batch in slice_by_bytes(texts, _BYTES_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            texts[batch].to_pylist(), add_special_tokens=False
        )
        encoded.append(pack_token_ids([encoding.ids for encoding in encodings]))
    return pa.concat_arrays(encoded)


class _WordEncoder:
    """Encodes each word as a stem plus a suffix; a non-simple word is treated as all suffix."""

    def __init__(self, tokenizer: Tokenizer):
        self._stems = WordCache(_StemEncoder(tokenizer))
        self._rests = WordCache(lambda suffixes: _encode_texts(tokenizer, suffixes))

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        stems = pc.ascii_rtrim(words.dictionary, _PUNCTUATION)
        is_simple = pc.equal(pc.utf8_ltrim(stems, _LETTERS), "")
        suffixes = pc.if_else(
            is_simple, pc.utf8_ltrim(words.dictionary, _LETTERS), words.dictionary
        )
        stem_ids = self._stems.look_up(pc.if_else(is_simple, pc.utf8_lower(stems), ""))
        ids = pc.binary_join_element_wise(stem_ids, self._rests.look_up(suffixes), b"")
        return concat_blobs(ids.take(words.indices), offsets)


class _StemEncoder:
    """Applies only the BPE merges to batches of stems and splits the ids at end-of-word tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self._merges = Tokenizer(tokenizer.model)
        self._merges.pre_tokenizer = WhitespaceSplit()
        to_byte_level = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._spelling = {
            ord(letter): to_byte_level(letter)[0][0] for letter in _LETTERS
        }
        vocabulary = tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [i for token, i in vocabulary.items() if token.endswith(_WORD_END)]
        ] = True

    def __call__(self, stems: pa.Array) -> pa.Array:
        encoded = [np.zeros(0, ID_TYPE)]
        for batch in slice_by_bytes(stems, _BYTES_PER_CALL):
            line = " ".join(stems[batch].to_numpy(zero_copy_only=False)).translate(
                self._spelling
            )
            encoded.append(
                np.array(self._merges.encode_batch_fast([line])[0].ids, ID_TYPE)
            )
        ids = np.concatenate(encoded)
        ends = np.flatnonzero(np.append(True, self._ends_word[ids]))
        return to_binary_array(
            ids, ends[lengths_to_offsets(pc.binary_length(stems).to_numpy() > 0)]
        )
