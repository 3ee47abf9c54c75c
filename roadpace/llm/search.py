"""Exact top-k inner product search using distributed histogram selection.

Query blocks are paired with candidate blocks in tiles of bounded size, and individual scores are
shuffled only if they reach the top-k threshold. Each pass sums the per-tile score histograms for
every query and narrows the range of its kth highest score to one bin. Once that score is known, a
final pass selects the higher scores and the ties with the smallest ids.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from roadpace.llm.batches import lengths_to_offsets, parent_indices
from roadpace.session import materialize

# Below this squared norm, scores and their differences fit in a 64-bit integer.
MAX_SQUARED_NORM = 2.0**60
_BIN_BITS = 8
_BINS = 1 << _BIN_BITS
_SCORES_PER_BATCH = 1 << 18
_HISTOGRAM_SCHEMA = "query bigint, wanted bigint, low bigint, n bigint"
_MATCH_SCHEMA = "query bigint, query_id bigint, vec_id bigint, score bigint"


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    A row is dropped if its id or vector is null, if any component is null or non-finite, or if its
    squared norm reaches ``MAX_SQUARED_NORM``, where scores could overflow.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    df = embeddings.select(col("vec_id").cast("bigint"), scaled.alias("vector"))
    valid_df = df.filter(
        col("vec_id").isNotNull() & (_squared_norm("vector") < MAX_SQUARED_NORM)
    )
    return valid_df.withColumn("vector", transform("vector", lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    query_block_size: int = 2048,
    candidate_block_size: int = 8192,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    Both inputs must come from ``quantize``; other columns are ignored. Candidates with the query's
    own id are excluded, and ties go to the smaller ``vec_id``. If there are fewer than ``k``
    candidates, all are returned. Shorter vectors are zero-padded. Neither queries nor candidates
    are deduplicated. The result is empty if either input is empty.
    """
    if min(k, query_block_size, candidate_block_size) < 1:
        raise ValueError("k and the block sizes must be positive")
    queries = _with_row_ids(queries, "query")
    tiles = _TileGrid(queries, candidates, query_block_size, candidate_block_size)
    # The search range starting at ``low`` contains the kth score and ``wanted`` of the top k.
    ranges_df = queries.withColumns({"low": lit(-tiles.reach), "wanted": lit(k)})
    for shift in reversed(range(0, (2 * tiles.reach).bit_length(), _BIN_BITS)):
        histograms_df = tiles.scan(
            ranges_df, _make_histogram_fn(shift), _HISTOGRAM_SCHEMA
        )
        ranges_df = queries.join(
            materialize(_find_kth_bin(histograms_df), "ranges"), "query"
        )
    rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    matches_df = tiles.scan(ranges_df, _select_top_scores, _MATCH_SCHEMA)
    ranked_df = matches_df.withColumn("rank", row_number().over(rank_window))
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class _TileGrid:
    """Grid of query blocks by candidate blocks, hash-partitioned by row id rather than by value."""

    def __init__(
        self, queries: DataFrame, candidates: DataFrame, height: int, width: int
    ):
        self._candidates = _with_row_ids(candidates, "row")
        query_stats = _get_vector_stats(queries)
        candidate_stats = _get_vector_stats(self._candidates)
        self._n_down = query_stats.n // height + 1
        self._n_across = candidate_stats.n // width + 1
        # Strict upper bound on the absolute score (Cauchy-Schwarz), with a margin for rounding.
        self.reach = (
            int(math.sqrt(query_stats.square * candidate_stats.square) * (1 + 1e-9)) + 1
        )

    def scan(self, queries: DataFrame, reduce_fn: Callable, schema: str) -> DataFrame:
        """Score every tile and return the rows ``reduce_fn`` produces from each batch of scores."""
        column_names = [column.split()[0] for column in schema.split(", ")]
        score_bound = self.reach

        def scan_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            parts = [
                np.column_stack(reduce_fn(*batch))
                for batch in _iter_score_batches(left, right, score_bound)
            ]
            rows = np.concatenate([np.empty((0, len(column_names)), np.int64), *parts])
            return pa.table(list(rows.T), column_names)

        query_df = queries.withColumns(
            {
                "down": _block("query", self._n_down),
                "across": _explode_block_ids(self._n_across),
            }
        )
        candidate_df = self._candidates.withColumns(
            {
                "down": _explode_block_ids(self._n_down),
                "across": _block("row", self._n_across),
            }
        )
        tiles = query_df.groupBy("down", "across").cogroup(
            candidate_df.groupBy("down", "across")
        )
        return tiles.applyInArrow(scan_tile, schema)


def _with_row_ids(vectors: DataFrame, id_col: str) -> DataFrame:
    """Assign unique row ids and materialize the result so they stay stable across passes."""
    row_id = monotonically_increasing_id().alias(id_col)
    return materialize(vectors.select(row_id, "vec_id", "vector"), "vectors")


def _block(id_col: str, n_blocks: int) -> Column:
    return pmod(xxhash64(id_col), n_blocks).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _squared_norm(vector_col: str) -> Column:
    return aggregate(vector_col, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _get_vector_stats(vectors: DataFrame) -> Row:
    max_squared_norm = coalesce(F.max(_squared_norm("vector")), lit(0.0))
    return vectors.agg(count("*").alias("n"), max_squared_norm.alias("square")).first()


def _find_kth_bin(histograms_df: DataFrame) -> DataFrame:
    """Return each query's lowest bin containing a top-k result, and the number of results in it."""
    totals_df = histograms_df.groupBy("query", "wanted", "low").agg(
        F.sum("n").alias("n")
    )
    n_above = F.sum("n").over(Window.partitionBy("query").orderBy(desc("low"))) - col(
        "n"
    )
    bins_df = totals_df.withColumn("wanted", col("wanted") - n_above).filter(
        "wanted > 0"
    )
    return bins_df.groupBy("query").agg(
        F.min("low").alias("low"), F.min("wanted").alias("wanted")
    )


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table, score_bound: int
) -> Iterator[tuple]:
    """Yield ``(query columns, ascending candidate ids, scores)`` for each batch of queries."""
    if not queries.num_rows or not candidates.num_rows:
        return
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    # Matrix multiplication is much faster with doubles, which are exact for integers up to 2^53.
    vectors = _to_matrix(
        [queries["vector"], candidates["vector"]],
        float if score_bound < 2**53 else np.int64,
    )
    query_matrix, candidate_matrix = np.split(vectors, [queries.num_rows])
    columns = {
        name: queries[name].to_numpy() for name in ("query", "vec_id", "low", "wanted")
    }
    batch_size = max(1, _SCORES_PER_BATCH // len(ids))
    for start in range(0, len(query_matrix), batch_size):
        query_batch = {
            name: values[start : start + batch_size] for name, values in columns.items()
        }
        scores = (query_matrix[start : start + batch_size] @ candidate_matrix.T).astype(
            np.int64
        )
        scores[query_batch["vec_id"][:, None] == ids] = -score_bound - 1
        yield query_batch, ids, scores


def _to_matrix(columns: list[pa.ChunkedArray], dtype: type) -> np.ndarray:
    lengths = np.concatenate(
        [pc.list_value_length(column).to_numpy() for column in columns]
    )
    offsets = lengths_to_offsets(lengths)
    rows = parent_indices(offsets)
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    values = np.concatenate([pc.list_flatten(column).to_numpy() for column in columns])
    matrix[rows, np.arange(len(rows)) - offsets[rows]] = values
    return matrix


def _make_histogram_fn(shift: int) -> Callable:
    """Return a function that counts scores in bins of width ``2 ** shift``.

    Bins below the one containing the tile's local kth score are omitted.
    """

    def compute_histogram(queries: dict, _ids: np.ndarray, scores: np.ndarray) -> tuple:
        # Each query gets an underflow and an overflow bin for out-of-range scores.
        bin_indices = np.clip((scores - queries["low"][:, None]) >> shift, -1, _BINS)
        bin_indices += 1 + (_BINS + 2) * np.arange(len(scores))[:, None]
        counts = np.bincount(bin_indices.ravel(), minlength=len(scores) * (_BINS + 2))
        counts = counts.reshape(len(scores), -1)[:, 1:-1]
        n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        rows, bins = np.nonzero((counts > 0) & (n_above < queries["wanted"][:, None]))
        lower_bounds = queries["low"][rows] + (bins << shift)
        return (
            queries["query"][rows],
            queries["wanted"][rows],
            lower_bounds,
            counts[rows, bins],
        )

    return compute_histogram


def _select_top_scores(queries: dict, ids: np.ndarray, scores: np.ndarray) -> tuple:
    """Select the scores above each query's kth score, plus up to ``wanted`` ties with it."""
    rows, columns = np.nonzero(scores >= queries["low"][:, None])
    is_tie = scores[rows, columns] == queries["low"][rows]
    tie_rank = np.cumsum(is_tie) - is_tie
    tie_rank -= tie_rank[np.searchsorted(rows, rows)]
    keep_mask = ~is_tie | (tie_rank < queries["wanted"][rows])
    rows = rows[keep_mask]
    columns = columns[keep_mask]
    return (
        queries["query"][rows],
        queries["vec_id"][rows],
        ids[columns],
        scores[rows, columns],
    )
