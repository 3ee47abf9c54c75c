"""Encode and decode text with SentencePiece using a lookup table of distinct chunks.

No piece crosses a whitespace marker, so a text's ids are the concatenated ids of its
marker-prefixed words (*chunks*). Spark deduplicates the corpus's chunks and encodes each once, then
tasks reassemble the ids by position. The texts are never shuffled, and frequent words cause no skew.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length

from roadpace.llm.batches import (
    MEGABYTE,
    Kernel,
    WordCache,
    apply_kernel,
    concat_blobs,
    slice_by_bytes,
    text_or_empty,
)
from roadpace.llm.frames import keep_most_frequent, with_struct_fields
from roadpace.llm.piece_model import PieceModel, read_piece_model
from roadpace.llm.token_ids import id_literal

# Together with the row limit, this bounds the size of the broadcast lookup table.
_MAX_SHARED_CHUNK_BYTES = 48
_MAX_BATCH_BYTES = 4 * MEGABYTE


def build_chunk_table(
    docs: DataFrame, model_path: str, most_chunks: int = 400_000
) -> DataFrame:
    """Build a lookup table of distinct chunks, with columns ``chunk``, ``count`` and ``ids``.

    To stay small enough to broadcast, the table excludes unusually long chunks and is limited to
    the ``most_chunks`` most frequent. ``encode_pieces`` still encodes missing chunks exactly.
    """
    model_proto = read_piece_model(model_path)

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_proto)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _MAX_BATCH_BYTES):
                chunk_counts = model.chunks(batch["text"][row_slice])[0].value_counts()
                yield pa.record_batch(chunk_counts.flatten(), ["chunk", "count"])

    texts_df = docs.select(text_or_empty().alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_chunks, "chunk string, count bigint")
    short_chunks_df = partial_counts_df.filter(
        octet_length("chunk") <= _MAX_SHARED_CHUNK_BYTES
    )
    counts_df = short_chunks_df.groupBy("chunk").agg(F.sum("count").alias("count"))
    ids = apply_kernel(lambda: PieceModel(model_proto).segment, col("chunk"), "binary")
    return keep_most_frequent(counts_df, most_chunks).withColumn("ids", ids)


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_bos_eos: bool = True,
    most_chunks: int = 400_000,
    decode: bool = False,
) -> DataFrame:
    """Add an ``ids`` column that matches sentencepiece's encoding of the full ``text``.

    Chunks missing from the broadcast table are encoded and cached per task, so ``most_chunks``
    never affects the output. If ``decode`` is set, the same task also adds a ``decoded`` column.

    Null or empty text yields only the BOS and EOS ids, if enabled. Merge ties are broken as in the
    library. Duplicate rows get identical ids, and empty input yields empty output. Other columns
    are preserved unless an added column has the same name.
    """
    model_proto = read_piece_model(model_path)
    chunk_table = (
        build_chunk_table(docs, model_path, most_chunks)
        .select("chunk", "ids")
        .toArrow()
    )
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        chunk_table.combine_chunks()
    )

    def make_encoder() -> Kernel:
        model = PieceModel(model_proto)
        cache = WordCache(model.segment, broadcast_table.value)

        def encode(texts: pa.Array) -> pa.Array:
            chunks, offsets = model.chunks(texts)
            ids = concat_blobs(cache.look_up(chunks), offsets)
            ids = model.framed(ids) if add_bos_eos else ids
            fields = (
                {"ids": ids, "decoded": model.decode(ids)} if decode else {"ids": ids}
            )
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return encode

    schema = "ids binary, decoded string" if decode else "ids binary"
    return with_struct_fields(
        docs, apply_kernel(make_encoder, text_or_empty(), schema, _MAX_BATCH_BYTES)
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column. Null ids decode to an empty string."""
    model_proto = read_piece_model(model_path)
    ids = coalesce("ids", id_literal())
    decoded = apply_kernel(lambda: PieceModel(model_proto).decode, ids, "string")
    return encoded_df.withColumn("decoded", decoded)
