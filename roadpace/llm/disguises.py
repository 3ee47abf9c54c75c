"""Transducers that deobfuscate identifiers while tracking offsets into the original text.

They run in a fixed order: homoglyphs, invisible characters, spelled-out digits, and then
obfuscated forms of ``+``, ``@`` and ``.``. Each runs in time linear in the text length.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass

DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# A bare " at " is common in prose, so it only matches before an obfuscated dot and one of these TLDs.
TOP_LEVEL_DOMAINS = (
    "com",
    "org",
    "net",
    "edu",
    "gov",
    "info",
    "io",
    "de",
    "es",
    "eu",
    "fr",
    "uk",
)
# Cyrillic letters, Greek letters and punctuation that look like ASCII but do not normalise to it.
CONFUSABLES = {
    "аеіјорсѕухԁһ": "aeijopcsyxdh",
    "АВЕІЈКМНОРСЅТХ": "ABEIJKMHOPCSTX",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–−。": "-----.",
}
# Compatibility forms and the digits of other scripts all lie below this code point.
_CODE_POINT_LIMIT = 0x20000

_DIGIT_WORD = "|".join(DIGIT_WORDS)
_TLD = "|".join(TOP_LEVEL_DOMAINS)
_DOT = r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot |_dot_"
_AT = r" ?[\[({<] ?(?:at|@) ?[\])}>] ?| @ |_at_"
_LABEL = r"[a-z0-9-]{1,63}"
_OBFUSCATED_DOMAIN = rf"(?:{_LABEL}\.){{0,3}}{_LABEL}(?:{_DOT})(?:{_LABEL}(?:\.|{_DOT})){{0,3}}(?:{_TLD})\b"


@dataclass(frozen=True)
class Transducer:
    """A rule that rewrites each match of ``pattern``.

    ``hint`` is a prefilter regex that matches any text ``pattern`` does. Both ignore ASCII case.
    """

    pattern: str
    rewrite: Callable[[re.Match], str]
    hint: str


TRANSDUCERS = (
    Transducer(
        "[\u00ad\u200b-\u200f\u2060\ufeff]+",
        lambda _: "",
        "[\u00ad\u200b-\u2060\ufeff]",
    ),
    Transducer(
        rf"\b({_DIGIT_WORD})\b(?:[ -](?=(?:{_DIGIT_WORD})\b))?",
        lambda match: str(DIGIT_WORDS.index(match[1].lower())),
        rf"\b(?:{_DIGIT_WORD})\b",
    ),
    Transducer(
        r"(?<=[0-9])[oil](?=[0-9])",
        lambda match: "0" if match[0] in "oO" else "1",
        "[0-9][oil]",
    ),
    Transducer(r"\bplus ?(?=[0-9])", lambda _: "+", r"\bplus"),
    Transducer(rf"{_AT}| at (?={_OBFUSCATED_DOMAIN})", lambda _: "@", f"{_AT}|{_DOT}"),
    Transducer(_DOT, lambda _: ".", _DOT),
)
# Text that does not match this pattern is left unchanged. The final character class excludes ASCII
# and the accented Latin letters, none of which are homoglyphs.
ANY_HINT = "|".join(
    [*(f"(?i:{step.hint})" for step in TRANSDUCERS), r"[^\x00-\x7fÀ-ž]"]
)


class Alignment:
    """Offset mapping from one transducer's output spans to its input spans."""

    def __init__(self) -> None:
        self._starts: list[int] = []
        self._rewrites: list[tuple[int, int, int]] = []

    def add(self, source_start: int, source_end: int, length: int) -> None:
        """Record that an input span was replaced with ``length`` characters."""
        end, _, previous_source_end = (
            self._rewrites[-1] if self._rewrites else (0, 0, 0)
        )
        start = end + source_start - previous_source_end
        self._starts.append(start)
        self._rewrites.append((start + length, source_start, source_end))

    def source_of(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at ``position``."""
        if n_preceding := bisect_right(self._starts, position):
            end, source_start, source_end = self._rewrites[n_preceding - 1]
            if position < end:
                return source_start, source_end
            position += source_end - end
        return position, position + 1


@dataclass(frozen=True)
class NormalisedText:
    """Deobfuscated text and its alignments to the original."""

    text: str
    alignments: list[Alignment]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the normalised text back to the original text."""
        for alignment in reversed(self.alignments):
            start = alignment.source_of(start)[0]
            end = alignment.source_of(end - 1)[1]
        return start, end


class Normaliser:
    """Pipeline that applies all transducers in order."""

    def __init__(self) -> None:
        self._to_ascii = _build_homoglyph_map()
        flags = re.ASCII | re.IGNORECASE
        self._steps = [
            (re.compile(step.pattern, flags), step.rewrite) for step in TRANSDUCERS
        ]

    def __call__(self, text: str) -> NormalisedText:
        # Each character maps to a single character, so offsets are preserved.
        text = text.translate(self._to_ascii)
        alignments = []
        for pattern, rewrite in self._steps:
            text, alignment = _transduce(text, pattern, rewrite)
            alignments.append(alignment)
        return NormalisedText(text, alignments)


def _transduce(
    text: str, pattern: re.Pattern, rewrite: Callable
) -> tuple[str, Alignment]:
    alignment = Alignment()

    def rewrite_and_record(match: re.Match) -> str:
        replacement = rewrite(match)
        alignment.add(*match.span(), len(replacement))
        return replacement

    return pattern.sub(rewrite_and_record, text), alignment


def _build_homoglyph_map() -> dict[int, int]:
    """Map fullwidth, styled and non-Latin variants of ASCII characters to ASCII."""
    table = str.maketrans("".join(CONFUSABLES), "".join(CONFUSABLES.values()))
    for code_point in range(0x80, _CODE_POINT_LIMIT):
        character = chr(code_point)
        normalised = str(
            unicodedata.decimal(character, unicodedata.normalize("NFKC", character))
        )
        if len(normalised) == 1 and normalised.isascii():
            table[code_point] = ord(normalised)
    return table
