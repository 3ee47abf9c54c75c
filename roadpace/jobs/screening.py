"""Quarantine malformed lines as the first step of every job that reads raw lines."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadpace.operators.lines import READING_COLUMNS
from roadpace.session import cached, run_concurrently
from roadpace.sources.outputs import QUARANTINE
from roadpace.sources.store import Store


def quarantine_and_process(
    parsed: DataFrame,
    store: Store,
    process_valid: Callable[[DataFrame], None],
    carry: Sequence[str] = (),
    bounded: bool = True,
) -> None:
    """Write raw lines with an ``error`` to ``quarantine`` and pass the rest to ``process_valid``.

    ``process_valid`` receives the reading columns and the passthrough columns in ``carry``. A
    ``bounded`` input, such as a micro-batch, is parsed once and cached, retaining raw text only for
    the few lines that need it. Other inputs are read twice and never cached. Invalid lines are
    rebalanced to avoid writing many small files.
    """
    raw_columns = [
        name for name in parsed.columns if name not in (*READING_COLUMNS, "error")
    ]
    error_only_columns = {
        name: expr(f"nvl2(error, {name}, NULL)")
        for name in raw_columns
        if name not in carry
    }
    with (
        cached(parsed.withColumns(error_only_columns))
        if bounded
        else nullcontext(parsed)
    ) as lines:
        invalid_lines = lines.filter("error IS NOT NULL").selectExpr(
            *raw_columns, "error AS reason"
        )
        run_concurrently(
            store.spark,
            lambda: store.append(QUARANTINE, invalid_lines.hint("rebalance")),
            lambda: process_valid(
                lines.filter("error IS NULL").select(*carry, *READING_COLUMNS)
            ),
        )
