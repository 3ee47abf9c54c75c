"""Compression-based language identification: predict the language with the shortest code length."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from roadpace.llm.batches import (
    MEGABYTE,
    apply_kernel,
    sum_lists,
    map_batches,
    slice_by_bytes,
    text_or_empty,
)
from roadpace.llm.frames import (
    keep_most_frequent,
    unique_column_name,
    with_struct_fields,
)
from roadpace.llm.ppm import MAX_ORDER, ContextTree, extract_byte_ngrams

UNDETERMINED = "und"
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """One frozen context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]


def fit_language_model(
    docs: DataFrame, order: int = 3, most_grams: int = 2_000_000
) -> LanguageModel:
    """Fit a model by counting the byte n-grams of each full ``text``, grouped by ``lang``.

    Rows with a null language or no text are ignored, and duplicate rows are counted each time. To
    bound the size of the model sent to tasks, it keeps only the most frequent n-grams per language,
    up to ``most_grams`` in total. Pruned n-grams are encoded with escapes, like unseen ones.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")

    def count_by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                batch_counts = _count_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                )
                yield from batch_counts.append_column(
                    "lang", pa.repeat(lang, len(batch_counts))
                ).to_batches()

    labelled_docs = docs.filter("lang IS NOT NULL AND text != ''").select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    partial_counts = map_batches(
        labelled_docs, count_by_lang, "gram bigint, count bigint, lang string"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    table = keep_most_frequent(counts, most_grams, col("lang")).toArrow()
    trees = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.equal(table["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, using only each row's full ``text``.

    ``score`` is the posterior of the best language under a uniform prior, and ``bits_per_byte`` is
    its code length. Ties are broken by language name. The result is ``und``, 0 and null if the text
    is null or has no letters, or if the model has no languages.

    Duplicate rows get identical results, and empty input gives empty output. Existing columns with
    these names are replaced; all others pass through. No shuffle is required.
    """
    kernel = partial(_predict, model=model)
    prediction = apply_kernel(
        lambda: kernel, text_or_empty(), _PREDICTION_SCHEMA, 3 * MEGABYTE
    )
    return with_struct_fields(docs, prediction)


def keep_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8,
) -> DataFrame:
    """Keep rows with a confident language prediction, and use it to fill a null ``lang``.

    A row is dropped if it is ``und``, if no language reaches ``min_score``, or if the best language
    exceeds ``max_bits_per_byte``, as happens for an unseen script. Other columns are unchanged.
    A model with no languages only rejects texts that have no letters.
    """
    if not model.trees:
        return docs.filter(col("text").rlike(r"\p{L}"))
    row_col = unique_column_name(docs, "row")
    predictions = identify_languages(
        docs.select(struct("*").alias(row_col), "text"), model
    )
    is_confident = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    labelled_row = col(row_col).withField(
        "lang", coalesce(col(row_col)["lang"], "lang_pred")
    )
    return (
        predictions.filter(is_confident)
        .select(labelled_row.alias(row_col))
        .select(f"{row_col}.*")
    )


def _count_ngrams(texts: pa.Array, order: int) -> pa.Table:
    partial_counts = []
    for row_slice in slice_by_bytes(texts, 4 * MEGABYTE):
        ngrams, counts = np.unique(
            extract_byte_ngrams(texts[row_slice], order)[0], return_counts=True
        )
        partial_counts.append(
            pa.table({"gram": ngrams.astype(np.int64), "count": counts})
        )
    grouped = pa.concat_tables(partial_counts).group_by("gram", use_threads=False)
    return grouped.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    ngrams, offsets = extract_byte_ngrams(texts, model.order)
    encoded = pa.array(ngrams).dictionary_encode()
    del ngrams
    distinct = np.array(encoded.dictionary, np.int64)
    indices = encoded.indices.to_numpy()
    code_lengths = [tree.code_lengths(distinct) for tree in model.trees.values()]
    bits = np.zeros((max(1, len(model.trees)), len(texts)))
    # Summing needs 16 bytes of memory per byte of text, so process a few texts at a time.
    for row_slice in slice_by_bytes(texts, MEGABYTE // 8):
        slice_offsets = offsets[row_slice.start : row_slice.stop + 1]
        slice_indices = indices[slice_offsets[0] : slice_offsets[-1]].astype(np.intp)
        for i, lengths in enumerate(code_lengths):
            bits[i, row_slice] = sum_lists(
                lengths[slice_indices], slice_offsets - slice_offsets[0], np.float64
            )
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    is_known = has_letter & bool(model.trees)
    min_bits = bits.min(axis=0)
    labels = pa.array([*model.trees, UNDETERMINED])
    fields = {
        "lang_pred": labels.take(
            np.where(is_known, bits.argmin(axis=0), len(model.trees))
        ),
        "score": np.where(is_known, 1 / np.exp2(min_bits - bits).sum(axis=0), 0.0),
        "bits_per_byte": pa.array(
            min_bits / np.maximum(np.diff(offsets), 1), mask=~is_known
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
