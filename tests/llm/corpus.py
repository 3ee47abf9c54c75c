"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": ["th", "he", "ing", "er", "an", "wh", "ly", "ou"],
    "de": ["sch", "ung", "ei", "ä", "keit", "ge", "pf", "ß"],
    "fr": ["eau", "é", "que", "oi", "ment", "è", "ç", "aux"],
}


def make_words(n_words: int, seed: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def make_prose(n_words: int, seed: int, lang: str = "en") -> str:
    """Generate ``n_words`` synthetic words, grouped into ten-word sentences."""
    words = make_words(n_words, seed, lang)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "one",
    "  two  spaces   and more    ",
    "line\nline\n\nline\r\n",
    "nul\x00and \x01 controls\x01\x1f",
    "It's İstanbul, ΟΔΟΣ e\u0301 \u0301x\u00a0y\u2003z",
    "日本語のテキスト 🙂🙂 𓀀𓀁",
    "a▁b ▁ ▁▁c <s> <0x41> <unk> <|endoftext|>x",
    "x" * 5_000,
    " " * 70 + "indented",
    make_prose(30_000, 0),
]


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    **extra_columns,
) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with the columns an operator creates."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, ordered by ``doc_id`` with nulls last."""
    return df.toArrow().sort_by("doc_id").to_pylist()
