"""Count tokens for a unigram vocabulary without building the token sequence.

An Aho-Corasick automaton finds every piece that occurs in a word. The Viterbi recurrence tracks
only the best score and its piece count, so no lattice, backpointers or ids are stored.
"""

import math

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from roadpace.llm.batches import (
    MEGABYTE,
    Kernel,
    WordCache,
    apply_kernel,
    sum_lists,
    text_or_empty,
)
from roadpace.llm.piece_model import PieceModel, read_piece_model

# Unigram tokenizers score an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the piece count of the most probable segmentation of the full ``text``.

    The SentencePiece model's pieces and scores are treated as a unigram vocabulary. BOS and EOS
    tokens are not counted. A BPE model file is also accepted, but the count is then that of a
    unigram tokenizer with the same vocabulary; use ``encode_pieces`` for the BPE ids.

    Null or empty texts have 0 tokens. See ``UnigramCounter`` for tie-breaking. Duplicate rows get
    equal counts, and empty input gives empty output. An existing ``n_tokens`` column is replaced;
    all others are preserved. There is no shuffle, and each task segments each distinct word once.
    """
    model_proto = read_piece_model(model_path)
    counter = UnigramCounter.of_model(SentencePieceProcessor(model_proto=model_proto))

    def make_kernel() -> Kernel:
        model = PieceModel(model_proto)
        cache = WordCache(counter.count_all)

        def kernel(texts: pa.Array) -> pa.Array:
            chunks, offsets = model.chunks(texts)
            return pa.array(sum_lists(cache.look_up(chunks).to_numpy(), offsets))

        return kernel

    n_tokens = apply_kernel(make_kernel, text_or_empty(), "bigint", 6 * MEGABYTE)
    return docs.withColumn("n_tokens", n_tokens)


class UnigramCounter:
    """Token counter that matches the segmentation of the tokenizers library's ``Unigram`` model.

    Scores are summed as doubles. When two paths to a position tie, the one with the longer last
    piece is chosen. Out-of-vocabulary characters count as one token per byte with
    ``byte_fallback``; otherwise each consecutive run of them counts as one token.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    @classmethod
    def of_model(cls, model: SentencePieceProcessor) -> "UnigramCounter":
        """Build a counter from the non-special pieces of a SentencePiece model."""
        ids = range(model.vocab_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))

    def count_all(self, words: pa.Array) -> pa.Array:
        """Return the token count of each word."""
        return pa.array(
            map(self.count, words.to_numpy(zero_copy_only=False)), pa.int32()
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in the best segmentation of a normalised word."""
        # Matches are ordered by end index, then by descending length.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            matches = sorted(
                [*matches, *self._unknowns(word)], key=lambda match: match[0]
            )
        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * len(best_scores)
        in_unknown_run = [False] * len(best_scores)
        for last_idx, (length, score, n_tokens) in matches:
            end = last_idx + 1
            start = end - length
            if (score := score + best_scores[start]) > best_scores[end]:
                best_scores[end] = score
                token_counts[end] = token_counts[start] + (
                    n_tokens or not in_unknown_run[start]
                )
                in_unknown_run[end] = not n_tokens
        return token_counts[-1]

    def _unknowns(self, word: str) -> list[tuple[int, tuple[int, float, int]]]:
        """Return a match per unknown character; a token count of 0 means runs are fused."""
        return [
            (
                idx,
                (
                    1,
                    self._unknown_score,
                    len(char.encode()) if self._byte_fallback else 0,
                ),
            )
            for idx, char in enumerate(word)
            if char not in self._characters
        ]
