"""Detect and redact email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text and again on the deobfuscated text, whose spans are mapped back
to offsets in the original. No shuffle is required.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from roadpace.llm.batches import apply_kernel, text_or_empty
from roadpace.llm.disguises import ANY_HINT, Normaliser

_SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match covering the code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Regex and validator for each PII kind. (*SKIP) does not affect the matches; it avoids retrying
# from every position in a long run of letters or digits.
_DETECTORS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9]++(?:[ -][0-9]++)*"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_DETECTORS)


def find_pii(docs: DataFrame) -> DataFrame:
    """Add a ``pii`` column of ``(kind, start, end, disguised)`` spans found in the full ``text``.

    Plain spans are the leftmost, non-overlapping matches of each kind that pass validation.
    Obfuscated spans are added unless a plain span of the same kind contains them. Offsets are in
    code points of the original text. Spans are sorted by start, with ties in ``KINDS`` order.

    Null or empty text has no spans. Rows are processed independently, so duplicates get identical
    results and empty input yields empty output. An existing ``pii`` column is overwritten; all
    other columns are preserved.
    """
    normalizer = Normaliser()

    def kernel(texts: pa.Array) -> pa.Array:
        spans = [[]] * len(texts)
        for row_idx, text in _prefilter_texts(texts):
            spans[row_idx] = find_pii_spans(text, normalizer)
        return pa.array(spans, _SPANS_ARROW_TYPE)

    return docs.withColumn(
        "pii", apply_kernel(lambda: kernel, text_or_empty(), _SPANS_TYPE)
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace the spans ``find_pii`` detects in ``text`` with ``[EMAIL]``, ``[IP]``, etc.

    Overlapping spans are merged into one placeholder, labeled with the first span's kind. Null text
    and text without PII are unchanged, as are all other columns and the row count.
    """
    normalizer = Normaliser()

    def kernel(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for row_idx, text in _prefilter_texts(texts):
            if spans := find_pii_spans(text, normalizer):
                redacted[row_idx] = _redact_spans(text, spans)
        return pa.array(redacted, pa.string())

    redacted_text = apply_kernel(lambda: kernel, text_or_empty(), "string")
    return docs.withColumn("text", coalesce(redacted_text, "text"))


def find_pii_spans(text: str, normalizer: Normaliser) -> list[Span]:
    """Return the plain and obfuscated PII spans in a single text."""
    normalized = normalizer(text)
    spans = []
    for kind in KINDS:
        raw_matches = list(_find_matches(kind, text))
        spans += [Span(kind, start, end, False) for start, end in raw_matches]
        if normalized.text == text:
            continue
        for start, end in _find_matches(kind, normalized.text):
            # Skip false positives from prices such as "5 @ 3.50".
            if kind == "email" and not normalized.text[end - 2 : end].isalpha():
                continue
            start, end = normalized.source_span(start, end)
            n_preceding = bisect_right(raw_matches, (start, len(text)))
            if not n_preceding or raw_matches[n_preceding - 1][1] < end:
                spans.append(Span(kind, start, end, True))
    return sorted(spans, key=lambda span: span.start)


def _find_matches(kind: str, text: str) -> Iterator[tuple[int, int]]:
    pattern, is_valid = _DETECTORS[kind]
    return (match.span() for match in pattern.finditer(text) if is_valid(match[0]))


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Return ``(row index, text)`` pairs for the texts that could contain PII.

    Only text with a digit, an ``@`` or a sign of obfuscation can match a detector.
    """
    is_candidate = pc.match_substring_regex(texts, f"[0-9@]|{ANY_HINT}")
    row_indices = np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False))
    return zip(row_indices, texts.take(row_indices).to_pylist())


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span.start >= offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
        offset = max(offset, span.end)
    return "".join(parts) + text[offset:]
