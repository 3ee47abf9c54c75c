"""Format conversations for training, validate role order and build the loss mask.

A template defines the special tokens and a finite-state machine whose state is the previous role.
Each turn stays in its own row, and long conversations are processed in chunks, so no conversation
has to fit in a single task.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby, islice
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    inline,
    lag,
    lit,
    regexp_replace,
    row_number,
    shiftright,
    struct,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpace.llm.batches import text_or_empty

_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, fault string"
)
_CONVERSATIONS_PER_BATCH = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format, allowed role transitions and the roles included in the loss.

    A turn consists of ``turn_start``, the role, a newline, the text, ``turn_end`` and
    ``separator``. Turn markers and ``reserved`` strings in the text are escaped by inserting a
    backslash after their first character, in addition to any already there. Escaping is reversible
    and leaves all other text unchanged.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: Sequence[str] = ("<|endoftext|>",)
    first_roles: Sequence[str] = ("system", "user")
    next_roles: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    last_roles: Sequence[str] = ("assistant",)
    loss_roles: Sequence[str] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(len(token) < 2 or "\\" in token for token in self._controls()):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def escape(self, text: Column) -> Column:
        """Escape special tokens in a text column."""
        return regexp_replace(text, self._inside_control(""), r"\\")

    def unescape(self, text: str) -> str:
        """Reverse ``escape`` and return the original text."""
        return re.sub(self._inside_control(r"\\"), "", text) if "\\" in text else text

    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)

    def _inside_control(self, pattern: str) -> str:
        return "|".join(
            rf"(?<={re.escape(token[0])}){pattern}(?=\\*{re.escape(token[1:])})"
            for token in self._controls()
        )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Expand each row of ``conv_id``, ``turn``, ``role`` and ``text`` into three segments.

    Returns ``conv_id``, ``segment`` (consecutive from 0), ``text``, ``loss`` and ``fault``.
    Concatenating ``text`` in segment order gives the formatted conversation. Invalid turns are
    formatted too. ``fault`` is null or the validation error: ``unknown_role``, ``out_of_order``, or
    ``unfinished`` if the last turn's role cannot end a conversation.

    A null text or role is treated as empty. Null turn numbers sort last. Rows with the same turn
    number, including duplicates, are all kept and ordered by role and text. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input gives no segments.
    """
    role = col("role")
    previous_role = col("previous_role")
    allowed = previous_role.isNull() & role.isin(*template.first_roles)
    for state, roles in template.next_roles.items():
        allowed |= previous_role.eqNullSafe(state) & role.isin(*roles)
    known_roles = {*template.first_roles, *template.next_roles, *template.last_roles}
    fault = (
        when(~role.isin(*sorted(known_roles)), "unknown_role")
        .when(~allowed, "out_of_order")
        .when(col("is_last") & ~role.isin(*template.last_roles), "unfinished")
    )
    is_loss_role = role.isin(*template.loss_roles)
    segments = [
        (concat(lit(template.turn_start), url_encode(role), lit("\n")), lit(False)),
        (template.escape(col("text")), is_loss_role),
        (
            lit(template.turn_end + template.separator),
            is_loss_role & template.loss_on_turn_end,
        ),
    ]
    structs = [
        struct(
            (col("position") * len(segments) + i).alias("segment"), text.alias("text")
        ).withField("loss", loss)
        for i, (text, loss) in enumerate(segments)
    ]
    return _with_turn_order(turns).select(
        "conv_id", inline(array(*structs)), fault.alias("fault")
    )


def audit_conversations(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Audit a template by parsing the formatted conversations and computing checksums.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role, newline, text, newline per
    turn), ``loss_chars`` and ``loss_sha256`` (of the unescaped text included in the loss),
    ``formatted_chars`` and the first ``fault``. SHA-256 is sequential, so each conversation is
    streamed through a single task, which buffers one turn at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        conversations = groupby(rows, key=lambda row: row[0])
        digests = (
            (conv_id, *_digest_conversation(group, template))
            for conv_id, group in conversations
        )
        while output_rows := list(islice(digests, _CONVERSATIONS_PER_BATCH)):
            yield pa.record_batch(list(zip(*output_rows)), schema)

    sorted_df = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.select("conv_id", "text", "loss", "fault").mapInArrow(
        compute_digests, _DIGEST_SCHEMA
    )


def _with_turn_order(turns: DataFrame, chunk_bits: int = 8) -> DataFrame:
    """Add each turn's ``position``, ``previous_role`` and ``is_last`` within its conversation."""
    turn_number = col("turn").cast("bigint")
    chunk_key = struct(
        col("conv_id").cast("bigint").alias("conv_id"),
        shiftright(turn_number, chunk_bits).alias("number"),
    )
    chunked_turns = turns.select(
        chunk_key.alias("stretch"),
        turn_number.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    conversation_window = Window.partitionBy("stretch.conv_id")
    running_window = conversation_window.orderBy(asc_nulls_last("stretch.number"))
    chunk_stats = (
        chunked_turns.groupBy("stretch")
        .agg(
            count("*").alias("n"),
            F.max(struct("turn", "role"))["role"].alias("last_role"),
        )
        .select(
            "stretch",
            (F.sum("n").over(running_window) - col("n")).alias("turns_before"),
            lag("last_role").over(running_window).alias("role_before"),
            F.sum("n").over(conversation_window).alias("n_turns"),
        )
    )
    chunk_window = Window.partitionBy("stretch").orderBy("turn", "role", "text")
    position = col("turns_before") + row_number().over(chunk_window) - 1
    return chunked_turns.join(chunk_stats, "stretch").select(
        "stretch.conv_id",
        "role",
        "text",
        position.alias("position"),
        coalesce(lag("role").over(chunk_window), "role_before").alias("previous_role"),
        (position == col("n_turns") - 1).alias("is_last"),
    )


def _digest_conversation(segments: Iterable[tuple], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    buffer, first_fault = "", None
    for _, text, loss, fault in segments:
        first_fault = first_fault or fault
        formatted_chars += len(text)
        if loss:
            unescaped = template.unescape(text)
            loss_chars += len(unescaped)
            loss_hash.update(unescaped.encode())
        *complete_turns, buffer = (buffer + text).split(
            template.turn_end + template.separator
        )
        for turn in complete_turns:
            role, _, body = turn.removeprefix(template.turn_start).partition("\n")
            turns_hash.update(
                f"{unquote_plus(role)}\n{template.unescape(body)}\n".encode()
            )
            n_turns += 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        first_fault,
    )
