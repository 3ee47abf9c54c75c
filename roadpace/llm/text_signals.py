"""Text signals used by the quality rules, computed as exact counts over the full text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadpace.llm.batches import (
    apply_kernel,
    to_binary_array,
    flatten_bytes,
    sum_lists,
    parent_indices,
    split_words,
    text_or_empty,
)
from roadpace.llm.frames import with_struct_fields

SIGNALS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a window of REPEAT_WINDOW words that occurs more than once",
    "n_lines": "lines with a word",
    "n_plain_words": "words of letters or digits, with no more than ordinary punctuation",
    "n_letterless_words": "words without a letter",
    "n_upper_words": "words in capitals",
    "n_sentence_ends": "words that end a sentence",
    "n_top_word": "occurrences of the most frequent word",
}
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_PLAIN_WORD = (
    r"""^["'(\[¿¡«„“‘]?[\pL\pN][\pL\pM\pN'’.,/-]*["')\]»”]?[.,;:!?]?["')\]»”’]?$"""
)
_SENTENCE_END = r"""[^.!?][.!?。]["')\]»”’]?$"""
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Add one ``bigint`` column per entry in ``SIGNALS``, replacing any column of the same name.

    All signals are 0 for a null, empty or blank ``text``. They are computed per row with no shuffle.
    """
    schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    return with_struct_fields(
        docs, apply_kernel(lambda: _compute_signals, text_or_empty(), schema)
    )


def _compute_signals(texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    text_indices = parent_indices(offsets)
    signals = {
        name: sum_lists(feature[codes], offsets)
        for name, feature in _compute_word_features(encoded.dictionary).items()
    }
    signals["n_words"] = np.diff(offsets).astype(np.int64)
    signals["n_repeat_words"] = sum_lists(
        _in_repeated_window(codes, text_indices), offsets
    )
    signals["n_top_word"] = np.zeros(len(texts), np.int64)
    np.maximum.at(signals["n_top_word"], *_count_codes_per_text(text_indices, codes))
    signals["n_lines"], signals["n_dup_lines"] = _count_lines(texts)
    return pa.StructArray.from_arrays(
        [signals[name] for name in SIGNALS], list(SIGNALS)
    )


def _compute_word_features(words: pa.Array) -> dict[str, np.ndarray]:
    features = {
        "word_chars": pc.utf8_length(words),
        "n_plain_words": pc.match_substring_regex(words, _PLAIN_WORD),
        "n_letterless_words": pc.invert(pc.match_substring_regex(words, r"\pL")),
        "n_upper_words": pc.utf8_is_upper(words),
        "n_sentence_ends": pc.match_substring_regex(words, _SENTENCE_END),
    }
    data, offsets = flatten_bytes(words)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    arrays = {
        name: feature.to_numpy(zero_copy_only=False)
        for name, feature in features.items()
    }
    return {**arrays, "n_symbols": sum_lists(is_symbol[data], offsets)}


def _count_codes_per_text(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, code) pair."""
    pairs, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    return pairs >> 32, counts


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    text_indices = parent_indices(lines.offsets.to_numpy())[has_word]
    distinct, _ = _count_codes_per_text(
        text_indices, lines.values.dictionary_encode().indices.to_numpy()[has_word]
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(distinct, minlength=len(texts))


def _in_repeated_window(codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Flag words in n-grams that repeat within a text, verifying hash matches exactly."""
    is_repeated = np.zeros(len(codes), bool)
    n_windows = len(codes) - REPEAT_WINDOW + 1
    if n_windows < 2:
        return is_repeated
    hashes = text_indices[:n_windows].astype(np.uint64)
    for step in range(REPEAT_WINDOW):
        hashes *= _HASH_MULTIPLIER
        hashes += codes[step : step + n_windows].view(np.uint64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = np.flatnonzero(
        pc.is_in(hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    )
    starts = starts[text_indices[starts] == text_indices[starts + REPEAT_WINDOW - 1]]
    positions = starts[:, None] + np.arange(REPEAT_WINDOW)
    windows = np.column_stack([text_indices[starts], codes[positions]]).astype(np.int32)
    window_keys = to_binary_array(
        windows.ravel(), np.arange(len(starts) + 1) * (REPEAT_WINDOW + 1)
    )
    window_codes = window_keys.dictionary_encode().indices.to_numpy()
    is_repeated[positions[np.bincount(window_codes)[window_codes] > 1]] = True
    return is_repeated
