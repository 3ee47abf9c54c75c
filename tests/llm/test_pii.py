"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpace.llm.disguises import ANY_HINT, Normaliser
from roadpace.llm.pii import find_pii, redact_pii, find_pii_spans
from roadpace.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    with_conflicting_columns,
)

NORMALISE = Normaliser()
FRAGMENTS = st.sampled_from(
    [
        *"a1_.@+- ()05",
        "255",
        "256.",
        "1.",
        "4111 1111",
        "b.c",
        "x@y.z",
        "one",
        " dot ",
        " at ",
        "о",
    ]
    + ["[at]", "com", "\u200b", "５", "plus", "é"]
)


def passes_luhn(digits):
    weighted = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def brute_force_pii_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(FRAGMENTS, max_size=25).map("".join))
def test_plain_spans_match_brute_force(text):
    spans = find_pii_spans(text, NORMALISE)
    assert [span[:3] for span in spans if not span.disguised] == brute_force_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert re.search(ANY_HINT, text, re.ASCII) or NORMALISE(text).text == text


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "ada [at] example [dot] org"),
        ("email", "ada(AT)example(.)org"),
        ("email", "ada dot king at mail dot example dot com"),
        ("email", "аdа＠ехаmрlе．оrg"),
        ("email", "a\u200bda\u200b@exam\u00adple.org"),
        ("ip", "one nine two dot zero dot two dot 44"),
        ("ip", "１９２.０.２.１"),
        ("card", "four one one one 1111 1l11 ١١١١"),
        ("phone", "plus one five five five-zero one zero-nine nine nine nine"),
    ],
)
def test_obfuscated_span_maps_to_original_offsets(kind, disguised):
    text = f"🙂 seven\u200b said [dot] this: {disguised}, two said."
    actual = [
        (span.kind, text[span.start : span.end])
        for span in find_pii_spans(text, NORMALISE)
    ]
    assert actual == [(kind, disguised)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot product.",
        "One or two, 5 @ 3.50 each.",
        "It is at example.com now.",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert find_pii_spans(text, NORMALISE) == []


def test_reports_plain_span_alongside_longer_obfuscated_span():
    assert find_pii_spans("jоhn@a.org", NORMALISE) == [
        ("email", 0, 10, True),
        ("email", 2, 10, False),
    ]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1 ", "one ", " at a dot "])
def test_scans_repetitive_input_in_linear_time(unit):
    assert find_pii_spans(unit * 100_000 + " ; a@b.org", NORMALISE)[-1].kind == "email"


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "a@b.c_d@e.f",
        "ada [at] example [dot] org",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [*range(len(texts) - 1), None]), "PII", "kind"
    )
    rows = collect_sorted_by_id(find_pii(docs))
    assert [len(row["pii"]) for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [2, 2, 1]
    assert {row["kind"] for row in rows} == {"clash"}
    assert find_pii(docs.limit(0)).count() == redact_pii(docs.limit(0)).count() == 0


def test_redaction_merges_overlaps_and_preserves_texts_without_pii(spark):
    texts = ["to jоhn@a.org or 192.0.2.1!", "+4222222222222 x", *EDGE_CASE_TEXTS]
    redacted = [
        row["text"]
        for row in collect_sorted_by_id(redact_pii(make_documents_df(spark, texts)))
    ]
    assert redacted == ["to [EMAIL] or [IP]!", "[PHONE] x", *EDGE_CASE_TEXTS]


def test_query_on_sample_corpus(spark, larger_dir):
    docs = collect_sorted_by_id(spark.read.parquet(f"{larger_dir}/documents.parquet"))
    for doc, row in zip(
        docs, collect_sorted_by_id(personal_data_spans(spark, larger_dir)), strict=True
    ):
        spans = brute_force_pii_spans(doc["text"])
        assert row["spans"] == ",".join(":".join(map(str, span)) for span in spans)
        assert row["n_card"] == sum(kind == "card" for kind, _, _ in spans)
