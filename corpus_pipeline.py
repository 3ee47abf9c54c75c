"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the document
schema. ``run`` materializes each stage as Parquet, so executor loss does not recompute a stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from roadpace.llm.inputs import WORD_TOKENIZER, read_corpus, get_tokenizer_path
from roadpace.llm.language import fit_language_model, keep_known_languages
from roadpace.llm.near_duplicates import drop_near_duplicates
from roadpace.llm.packing import pack_documents, build_padded_sequences
from roadpace.llm.pii import redact_pii
from roadpace.llm.quality import filter_by_quality
from roadpace.llm.shingles import SimilarityConfig
from roadpace.session import build_session, materialize, ensure_min_parallelism

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare_for_workers(docs: DataFrame) -> DataFrame:
    """Ensure enough partitions to use all cores, and default the Arrow batch size to 8 MB.

    The JVM and the Python worker hold several off-heap copies of each batch. At Spark's default
    of 64 MB, these use most of an executor's memory overhead.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, "8m")
    return ensure_min_parallelism(docs)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts in unknown languages.

    Also drops null texts and texts with no letters, and fills in null ``lang`` values.
    """
    docs = _prepare_for_workers(docs)
    return keep_known_languages(docs, fit_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, very short or repetitive, or fail the weighted quality rules."""
    return filter_by_quality(_prepare_for_workers(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and deduplicate on id and text."""
    return drop_near_duplicates(
        _prepare_for_workers(docs), SimilarityConfig(shingle_words=5, percent=80)
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for non-null texts."""
    redacted = redact_pii(_prepare_for_workers(docs))
    return redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the segments with their ids."""
    return pack_documents(
        _prepare_for_workers(docs), get_tokenizer_path(WORD_TOKENIZER)
    )


STAGES = [
    ("language_id", filter_languages),
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields no segments."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the padded sequences")
    args = parser.parse_args()
    segments = run(build_session("corpus pipeline"), args.data_dir)
    build_padded_sequences(segments).write.parquet(args.output)


if __name__ == "__main__":
    main()
