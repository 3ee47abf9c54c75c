"""Cluster near-duplicates with bottom-k MinHash, verifying every edge on the full shingle sets.

1. Sketch each text with a single hash function. Texts with identical sets become one *node*.
2. Apply prefix filtering. Near-duplicates share many sketch values, so when those are sorted by
   ascending frequency, they share one of the first few. Only this *prefix* is added to the
   inverted index.
3. Split each posting list into *tiles* of bounded size. One task estimates the similarities within
   a tile from union sketches. Another verifies the remaining candidates by exact Jaccard
   similarity and emits a spanning forest.
4. Handle skew without truncating any posting list. *Hot* nodes, whose prefix includes a value with
   a long posting list, are first connected as far as a linear number of tiles allows. Their
   postings are then built from the full sets, whose exact bounds distinguish near-duplicates from
   texts that only share a passage or template.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from roadpace.llm.batches import apply_kernel, text_or_empty
from roadpace.llm.frames import broadcast_if_small, unique_column_name
from roadpace.llm.shingles import (
    SimilarityConfig,
    cluster_by_exact_jaccard,
    build_overlap_matrix,
    shingle_sets,
    compare_sketches,
    sketch_texts,
)
from roadpace.operators.components import connected_components
from roadpace.session import materialize

_SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, sketch array<bigint>"
_ENTRY_COLUMNS = ("node", "weight", "value", "earlier")
# Number of hot posting lists searched per node in the first pass.
_INITIAL_ATTEMPTS = 3
# Number of preceding prefix values kept per posting, to skip pairs already compared in their lists.
_EARLIER_VALUES = 24
# Shingles per additional unit of node weight, so that blocks of long texts hold fewer nodes.
_SHINGLES_PER_WEIGHT = 16_384


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block: int = 128,
    max_broadcast_rows: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    marked ``kept``. The similarity threshold is inclusive. Null, empty and blank texts have no
    shingles and never match. Duplicate rows and ids each produce a row. A null id is used as the
    ``component_id`` only if the component has no other id. Other columns are ignored, and empty
    input gives no rows.

    A tile holds about ``2 * block`` nodes, and tables of up to ``max_broadcast_rows`` keys are
    broadcast rather than shuffled. Neither setting affects the result.
    """
    groups = _NearDuplicateSearch(docs, likeness, block, max_broadcast_rows).groups()
    doc_id = col("key.doc_id")
    component_id = col("first.doc_id")
    is_canonical = doc_id.eqNullSafe(component_id).alias("kept")
    return groups.select(
        doc_id, "n_shingles", component_id.alias("component_id"), is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block: int = 128,
    max_broadcast_rows: int = 200_000,
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, with all columns unchanged.

    The row with the smallest ``doc_id`` is kept, with ties broken by a hash of the text. Rows that
    match on both are deduplicated to one.
    """
    groups = materialize(
        _NearDuplicateSearch(docs, likeness, block, max_broadcast_rows).groups(),
        "groups",
    )
    key = unique_column_name(docs, "key")
    rows_per_key = groups.groupBy(
        col("key").alias(key), expr("key = first AS wins")
    ).count()
    duplicate_keys = materialize(
        rows_per_key.filter("NOT wins OR count > 1"), "contested"
    )
    keyed_docs = docs.withColumn(key, _row_key())
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(key), max_broadcast_rows), key, "anti"
    )
    tied_keys = broadcast_if_small(
        duplicate_keys.filter("wins").select(key), max_broadcast_rows
    )
    return unique_docs.union(
        keyed_docs.join(tied_keys, key, "semi").dropDuplicates([key])
    ).drop(key)


def _row_key() -> Column:
    """Build a join key that is stable across reads and sorts by id with nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"), doc_id, xxhash64("text").alias("text_hash")
    )


def _weight(n_shingles_col: str) -> Column:
    return expr(f"1 + {n_shingles_col} div {_SHINGLES_PER_WEIGHT}")


def _build_prefixes(
    nodes: DataFrame, values_col: str, min_overlap: Column
) -> DataFrame:
    """Build prefixes for the nodes that share at least ``min_overlap`` values with other nodes.

    ``shared`` lists those values by ascending frequency, each with its weighted node ``count``. Two
    nodes that meet each other's minimum overlap have a ``prefix`` value in common. Values unique to
    one node would sort first, but are omitted because they cannot produce a match.
    """
    sizes = F.size(values_col).cast("bigint").alias("size"), ceil(min_overlap).cast(
        "int"
    ).alias("needed")
    exploded = nodes.select("node", "weight", *sizes, values_col).withColumn(
        "value", explode(values_col)
    )
    counts = exploded.groupBy("value").agg(
        F.sum("weight").alias("count"), count("*").alias("n")
    )
    shared_values = materialize(counts.filter("n > 1").drop("n"), "shared")
    return (
        exploded.join(shared_values, "value")
        .groupBy("node", "weight", "size", "needed")
        .agg(sort_array(collect_list(struct("count", "value"))).alias("shared"))
        .filter("size(shared) >= needed")
        .withColumn("prefix", expr("slice(shared, 1, size(shared) - needed + 1)"))
    )


def _entries(nodes: DataFrame) -> DataFrame:
    """Explode each node's prefix into one posting per ``value``.

    ``place`` is the position in the prefix, and ``earlier`` is a bounded list of preceding values.
    """
    n_preceding = f"least(place, {_EARLIER_VALUES})"
    preceding = expr(f"slice(prefix, place - {n_preceding} + 1, {n_preceding})")
    postings = nodes.select("*", posexplode("prefix").alias("place", "value"))
    return postings.withColumn("earlier", preceding)


class _NearDuplicateSearch:
    """Stages of a near-duplicate search. Reused DataFrames are materialized to shared storage."""

    def __init__(
        self,
        docs: DataFrame,
        likeness: SimilarityConfig,
        block: int,
        max_broadcast_rows: int,
    ):
        self._texts = docs.select(_row_key().alias("key"), "text")
        self._likeness = likeness
        self._block = block
        self._most_broadcast = max_broadcast_rows

    def groups(self) -> DataFrame:
        """Return each row's ``key``, ``n_shingles`` and the smallest key in its group (``first``)."""
        df = self._sketches()
        by_fingerprint = df.filter("n_shingles > 0").groupBy("fingerprint")
        duplicates = by_fingerprint.agg(
            F.min("row").alias("node"), count("*").alias("n")
        ).filter("n > 1")
        df = df.join(
            self._small(materialize(duplicates, "copies")), "fingerprint", "left"
        )
        df = df.withColumn("node", coalesce("node", "row"))
        nodes = df.filter("n_shingles > 0 AND node = row")
        candidates = self._suspects(nodes.withColumn("weight", _weight("n_shingles")))
        df = self._with_component(df, self._links(candidates))
        min_keys = df.groupBy("component").agg(
            F.min("key").alias("first"), count("*").alias("n")
        )
        min_keys = self._small(
            materialize(min_keys.filter("n > 1").drop("n"), "firsts")
        )
        canonical_key = coalesce("first", "key").alias("first")
        return df.join(min_keys, "component", "left").select(
            "key", "n_shingles", canonical_key
        )

    def _small(self, keys: DataFrame) -> DataFrame:
        return broadcast_if_small(keys, self._most_broadcast)

    def _sketches(self) -> DataFrame:
        kernel = partial(sketch_texts, likeness=self._likeness)
        sketch = apply_kernel(lambda: kernel, text_or_empty(), _SKETCH_SCHEMA)
        df = self._texts.select("key", sketch.alias("of_text"))
        row_id = monotonically_increasing_id().alias("row")
        return materialize(df.select(row_id, "key", "of_text.*"), "sketches")

    def _suspects(self, nodes: DataFrame) -> DataFrame:
        """Return the candidate nodes, which share enough sketch values with other nodes.

        ``prefix`` keeps the values with short posting lists. If the full prefix also contains hot
        values, ``crowded`` holds a few of the node's hot values; otherwise it is null.
        """
        min_overlap = (
            self._likeness.least_shared()
            * F.size("sketch")
            / self._likeness.sketch_size
        )
        rare_values = F.filter("prefix", lambda entry: entry["count"] <= self._block)
        hot_values = F.filter("shared", lambda entry: entry["count"] > self._block)
        hot_values = transform(
            hot_values, lambda entry: struct(entry["value"], entry["count"])
        )
        hot_values = F.slice(sort_array(hot_values), 1, _INITIAL_ATTEMPTS)
        prefixes = _build_prefixes(nodes, "sketch", min_overlap).select(
            "node",
            "weight",
            rare_values["value"].alias("prefix"),
            when(F.size(rare_values) < F.size("prefix"), hot_values).alias("crowded"),
        )
        return materialize(
            nodes.select("node", "key", "sketch").join(prefixes, "node"), "suspects"
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Return verified edges ``(a, b)`` with the same components as the full similarity graph."""
        sets = self._full_sets(candidates)
        hot_nodes = candidates.filter("crowded IS NOT NULL")
        postings = _entries(candidates).select(*_ENTRY_COLUMNS)
        if hot_nodes.isEmpty():
            tiles = self._list_tiles(
                postings.withColumn("component", col("node")), candidates
            )
            return self._confirm(self._estimate(tiles), sets)
        edges = materialize(
            self._confirm(self._estimate(self._crowd_tiles(hot_nodes)), sets), "links"
        )
        hot_sets = sets.join(self._small(hot_nodes.select("node", "weight")), "node")
        postings = self._with_component(
            postings.union(self._exact_entries(hot_sets)), edges
        )
        return edges.union(
            self._confirm(self._estimate(self._list_tiles(postings, candidates)), sets)
        )

    def _full_sets(self, candidates: DataFrame) -> DataFrame:
        kernel = partial(shingle_sets, width=self._likeness.shingle_words)
        texts = self._texts.join(self._small(candidates.select("key", "node")), "key")
        # Rows with the same id and text share a key, so the join can produce duplicates.
        texts = texts.select("node", "text").dropDuplicates(["node"])
        shingles = apply_kernel(lambda: kernel, text_or_empty(), "array<bigint>")
        return materialize(texts.select("node", shingles.alias("values")), "sets")

    def _with_component(self, nodes: DataFrame, edges: DataFrame) -> DataFrame:
        labelled = nodes.join(self._small(connected_components(edges)), "node", "left")
        return labelled.withColumn("component", coalesce("component", "node"))

    def _crowd_tiles(self, hot_nodes: DataFrame) -> DataFrame:
        """Hash-partition the nodes of each hot value into blocks, salting the hash with the value."""
        postings = hot_nodes.select(
            "node", "sketch", inline("crowded").alias("value", "count")
        )
        block = pmod(xxhash64("node", "value"), ceil(col("count") / self._block))
        return postings.select(
            array("value", block, block).alias("tile"),
            block.alias("block"),
            "node",
            col("node").alias("component"),
            "sketch",
            array().cast("array<bigint>").alias("earlier"),
        )

    def _exact_entries(self, sets: DataFrame) -> DataFrame:
        """Return the full-set prefix postings that can be a matching pair's first common value.

        The overlap is bounded by the shingles remaining from that position, and the other set is at
        least as large as the smallest in the posting list (positional filtering; Xiao et al., 2008).
        """
        threshold_pct = self._likeness.percent
        size = col("size")
        prefixes = _build_prefixes(
            sets, "values", F.size("values") * float(threshold_pct) / 100
        ).select(
            "node",
            "weight",
            "size",
            F.size("shared").alias("n_shared"),
            # Invert the bits to keep these posting lists separate from those of the sketches.
            transform("prefix.value", lambda value: bitwise_not(value)).alias("prefix"),
        )
        postings = _entries(materialize(prefixes, "prefixes"))
        min_sizes = materialize(
            postings.groupBy("value").agg(F.min(size).alias("smallest")), "lists"
        )
        remaining = col("n_shared") - col("place")
        can_match = 100 * remaining >= threshold_pct * (
            size + greatest(col("smallest") - remaining, lit(0))
        )
        return (
            postings.join(min_sizes, "value").filter(can_match).select(*_ENTRY_COLUMNS)
        )

    def _list_tiles(self, postings: DataFrame, candidates: DataFrame) -> DataFrame:
        """Build tiles that cover every unresolved pair in each posting list.

        A pair is resolved if its nodes are in the same component or were already compared in the
        list of their previous prefix value. The largest such group (``clan``) in a list is only
        compared with blocks of nodes outside that group.
        """
        previous_value = try_element_at("earlier", lit(-1))
        group_keys = array_compact(
            array(
                array(lit(0), "component"),
                when(previous_value.isNotNull(), array(lit(1), previous_value)),
            )
        )
        postings = postings.withColumn("clans", group_keys)
        by_group = postings.withColumn("clan", explode("clans")).groupBy(
            "value", "clan"
        )
        group_sizes = by_group.agg(F.sum("weight").alias("count"))
        list_stats = group_sizes.groupBy("value").agg(
            F.sum(when(col("clan")[0] == 0, col("count"))).alias("n"),
            F.max(struct("count", "clan")).alias("largest"),
        )
        unresolved = self._small(
            materialize(list_stats.filter("largest.count < n"), "lists")
        )
        postings = postings.join(unresolved, "value").join(
            candidates.select("node", "sketch"), "node"
        )
        # A short posting list forms a single block, without splitting off its largest group.
        largest_size = when(col("n") > self._block, col("largest.count")).otherwise(0)
        in_largest = (largest_size > 0) & array_contains("clans", col("largest.clan"))
        n_other_blocks = ceil((col("n") - largest_size) / self._block)
        n_group_blocks = ceil(largest_size / self._block)
        node_hash = xxhash64("node")
        postings = postings.withColumns(
            {
                "block": when(
                    in_largest, n_other_blocks + pmod(node_hash, n_group_blocks)
                ).otherwise(pmod(node_hash, n_other_blocks)),
                "n_met": when(in_largest, n_other_blocks).otherwise(
                    n_other_blocks + n_group_blocks
                ),
            }
        )
        block_pairs = postings.withColumn(
            "other", explode(sequence(lit(0), col("n_met") - 1))
        )
        tile = expr("array(value, least(block, other), greatest(block, other)) AS tile")
        return block_pairs.select(
            tile, "block", "node", "component", "sketch", "earlier"
        )

    def _estimate(self, tiles: DataFrame) -> DataFrame:
        """Return each tile's nodes with similar sketches, along with their higher-id ``partners``."""
        sketch_size = self._likeness.sketch_size
        min_overlap = self._likeness.least_shared()

        def find_candidate_pairs(tile: pa.Table) -> pa.Table:
            # Sort for determinism, so that a retried task lists each pair under the same node.
            tile = tile.sort_by("node")
            _, low_block, high_block = tile["tile"][0].as_py()
            block = tile["block"].to_numpy()
            component = tile["component"].to_numpy()
            # Assign each pair to a single tile in the posting list of its first common value.
            pair_mask = (component[:, None] != component) & (
                block[:, None] + block == low_block + high_block
            )
            left, right = np.nonzero(
                np.triu(
                    pair_mask & ~build_overlap_matrix(tile["earlier"].combine_chunks())
                )
            )
            sketches = tile["sketch"].combine_chunks()
            similar = compare_sketches(sketches, left, right, sketch_size, min_overlap)
            left, right = left[similar], right[similar]
            offsets = np.searchsorted(left, np.arange(len(tile) + 1))
            neighbours = pa.ListArray.from_arrays(
                offsets, tile["node"].to_numpy()[right]
            )
            adjacency = tile.select(["tile", "node"]).append_column(
                "partners", neighbours
            )
            return adjacency.take(np.union1d(left, right))

        schema = "tile array<bigint>, node bigint, partners array<bigint>"
        return tiles.groupBy("tile").applyInArrow(find_candidate_pairs, schema)

    def _confirm(self, candidate_pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Verify pairs by exact Jaccard similarity and emit a star graph per component in each tile."""
        threshold_pct = self._likeness.percent

        def verify_pairs(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            nodes = tile["node"].to_numpy()
            neighbours = [
                np.searchsorted(nodes, node_ids)
                for node_ids in tile["partners"].to_numpy()
            ]
            roots = nodes[
                cluster_by_exact_jaccard(
                    tile["values"].combine_chunks(), neighbours, threshold_pct
                )
            ]
            return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})

        return (
            candidate_pairs.join(sets, "node")
            .groupBy("tile")
            .applyInArrow(verify_pairs, "a bigint, b bigint")
        )
