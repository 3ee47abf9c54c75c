"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each partition keeps a fixed number of windows open. A piece is assigned to the best-fitting window;
if it fits in none, the fullest window is emitted. Only the windows still open at the end of a
partition are shuffled, and each merge task handles those from a fixed number of partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    rpad,
    shiftright,
    struct,
    when,
)

from roadpace.llm.batches import (
    MEGABYTE,
    Kernel,
    map_batches,
    slice_by_bytes,
    text_or_empty,
)
from roadpace.llm.token_ids import ID_TYPE, id_literal
from roadpace.llm.word_tokens import make_encoder
from roadpace.session import materialize

_NUMERIC_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
_PIECE_SCHEMA = (
    ", ".join(f"`{name}` bigint" for name in _NUMERIC_COLUMNS)
    + ", ids binary, leftover boolean"
)
_PIECE_ARROW_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _NUMERIC_COLUMNS),
        ("ids", pa.binary()),
        ("leftover", pa.bool_()),
    ]
)
# A sequence id holds the partition id in its high bits and a counter in this many low bits.
# Counters for merged leftovers start at the midpoint of the counter range.
_COUNTER_BITS = 32
_WINDOWS_PER_BATCH = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    eos_id: int = 1,
    open_windows: int = 64,
    most_padding: int = 32,
    merged_partitions: int = 64,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``), split them into pieces and pack into sequences.

    Each document is encoded as its token ids followed by ``eos_id``. It is split when it exceeds
    ``window``, or when a sequence would otherwise need more than ``most_padding`` padding tokens.
    As a result, at most one sequence per ``merged_partitions`` partitions exceeds that limit.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence, contiguous from 0) and ``ids``.

    Null or empty text yields only the EOS id. Every row is packed, even with a null or duplicate
    ``doc_id``. Ties between windows go to the one filled first. Other columns are ignored, and
    empty input yields no pieces. The packing depends on the input's partitioning and row order.
    """
    if min(window, open_windows, merged_partitions) < 1 or most_padding < 0:
        raise ValueError(
            "sizes must be positive, and most_padding must not be negative"
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(
            window, most_padding, TaskContext.get().partitionId() << _COUNTER_BITS
        )
        pieces = _tokenize_documents(batches, make_encoder(tokenizer_json), eos_id)
        yield from _to_record_batches(packer.place(pieces, open_windows))
        yield from _to_record_batches(packer.take_open(), leftover=True)

    def merge_leftovers(key: tuple, leftovers: pa.Table) -> pa.Table:
        first_id = (2 * key[0].as_py() + 1) << (_COUNTER_BITS - 1)
        pieces = map(_Piece, *(leftovers[name].to_pylist() for name in _Piece._fields))
        merged_windows = _Packer(window, most_padding, first_id).merge(list(pieces))
        return pa.Table.from_batches(
            _to_record_batches(merged_windows), _PIECE_ARROW_SCHEMA
        )

    texts_df = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    # Materialize so that a task retry cannot produce two different packings of a partition.
    packed_df = materialize(
        map_batches(texts_df, pack_partition, _PIECE_SCHEMA), "packed"
    )
    group_key = floor(shiftright("sequence_id", _COUNTER_BITS) / merged_partitions)
    leftover_groups = (
        packed_df.filter("leftover").withColumn("team", group_key).groupBy("team")
    )
    merged_df = leftover_groups.applyInArrow(merge_leftovers, _PIECE_SCHEMA)
    return packed_df.filter("NOT leftover").union(merged_df).drop("leftover")


def build_padded_sequences(
    pieces_df: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into sequences: ``sequence_id``, ``ids``, ``n_tokens`` and ``offsets``.

    The ids are padded to ``window`` unless the token count is already a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces.ids", id_literal(), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padded_ids = rpad(
        ids, (padded_length * ID_TYPE.itemsize).cast("int"), id_literal(pad_id)
    )
    offsets = col("pieces.offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), "n_tokens", offsets
    )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, length: int) -> "_Piece":
        ids = self.ids[start * ID_TYPE.itemsize : (start + length) * ID_TYPE.itemsize]
        return self._replace(start=self.start + start, ids=ids)


@dataclass
class _Window:
    sequence_id: int
    room: int
    pieces: list[_Piece] = field(default_factory=list)


class _Packer:
    """Per-task best-fit packer that keeps open windows sorted by ascending remaining capacity."""

    def __init__(self, window_size: int, most_padding: int, first_id: int):
        self._size = window_size
        self._most_padding = most_padding
        self._ids = count(first_id)
        self._open: list[_Window] = []

    def place(
        self, pieces: Iterable[_Piece], max_open_windows: int
    ) -> Iterator[_Window]:
        """Assign pieces to windows in input order, yielding each window as it is closed."""
        for piece in pieces:
            offset = 0
            while remaining := piece.length - offset:
                best_fit_idx = bisect_left(
                    self._open, remaining, key=attrgetter("room")
                )
                if best_fit_idx < len(self._open):
                    window = self._open.pop(best_fit_idx)
                elif remaining >= self._size or len(self._open) < max_open_windows:
                    window = _Window(next(self._ids), self._size)
                elif (window := self._open.pop(0)).room <= self._most_padding:
                    yield window
                    continue
                n_tokens = min(remaining, window.room)
                window.pieces.append(piece.part(offset, n_tokens))
                window.room -= n_tokens
                offset += n_tokens
                if window.room:
                    insort(self._open, window, key=attrgetter("room"))
                else:
                    yield window

    def take_open(self) -> list[_Window]:
        """Remove and return all open windows."""
        windows, self._open = self._open, []
        return windows

    def merge(self, pieces: list[_Piece]) -> Iterator[_Window]:
        """Pack a bounded list by best-fit decreasing, then compact the underfilled windows."""
        pieces.sort(key=lambda p: (-p.length, p.doc_id is None, p.doc_id or 0, *p[1:]))
        yield from self.place(pieces, len(pieces))
        windows = self.take_open()
        yield from (window for window in windows if window.room <= self._most_padding)
        underfilled = [window for window in windows if window.room > self._most_padding]
        yield from self.place(
            (piece for window in underfilled for piece in window.pieces), 1
        )
        yield from self.take_open()


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], encode: Kernel, eos_id: int
) -> Iterator[_Piece]:
    eos_bytes = eos_id.to_bytes(ID_TYPE.itemsize, "little")
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], 6 * MEGABYTE):
            encoded = encode(batch["text"][row_slice]).to_pylist()
            for doc_id, ids in zip(batch["doc_id"][row_slice].to_pylist(), encoded):
                yield _Piece(
                    doc_id, 0, len(ids) // ID_TYPE.itemsize + 1, ids + eos_bytes
                )


def _to_record_batches(
    windows: Iterable[_Window], leftover: bool = False
) -> Iterator[pa.RecordBatch]:
    windows = iter(windows)
    while window_batch := list(islice(windows, _WINDOWS_PER_BATCH)):
        rows = []
        for window in window_batch:
            offset = 0
            for piece in window.pieces:
                source_fields = (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                )
                rows.append(
                    (*source_fields, window.sequence_id, offset, piece.ids, leftover)
                )
                offset += piece.length
        yield pa.record_batch(list(zip(*rows)), _PIECE_ARROW_SCHEMA)
