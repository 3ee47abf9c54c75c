"""Queries that run each corpus operator on a table in a data directory, hashing large outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from roadpace.llm.inputs import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_corpus,
    read_documents,
    get_tokenizer_path,
)
from roadpace.llm.language import fit_language_model, identify_languages
from roadpace.llm.near_duplicates import find_near_duplicate_groups
from roadpace.llm.packing import pack_documents
from roadpace.llm.pieces import encode_pieces
from roadpace.llm.pii import KINDS, find_pii
from roadpace.llm.quality import fit_label_model, score_quality
from roadpace.llm.search import quantize, top_inner_products
from roadpace.llm.sharding import assign_shards
from roadpace.llm.shingles import SimilarityConfig
from roadpace.llm.text_signals import compute_text_signals
from roadpace.llm.token_counts import count_tokens
from roadpace.llm.token_ids import id_count
from roadpace.session import materialize

BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""

NEAR_COPIES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ')
            FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common.n >= 80 * (x.n + y.n - common.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences; return each piece's position and ids' CRC-32."""
    pieces_df = pack_documents(
        read_documents(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    )
    crc = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's plain PII spans, plus all spans as a string."""
    plain_spans = F.filter("pii", lambda span: ~span["disguised"])

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def serialize_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans("pii").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality score and filter decision."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    signals_df = materialize(compute_text_signals(docs).drop("text"), "signals")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = score_quality(signals_df, fit_label_model(signals_df))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 20, return the top 20 others by inner product."""
    vectors = quantize(read_corpus(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, using the SentencePiece pieces as a unigram vocabulary."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )
    return counts_df.select("doc_id", "n_tokens")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), decode=True).select(
        "doc_id",
        id_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over 4-word shingles."""
    similarity_config = SimilarityConfig(shingle_words=4, percent=80)
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), similarity_config
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, co-locating identical texts."""
    checksum = coalesce(crc32("text"), lit(0))
    docs = read_corpus(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, n_shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
