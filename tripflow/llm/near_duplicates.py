"""Group near-duplicate documents with a multi-index Hamming join of MinHash signatures.

1. Documents with the same shingle set are deduplicated into one *node*, so exact duplicates add
   no further cost.
2. Every index key (see :class:`~tripflow.llm.minhash.HammingIndex`) has a *pivot*, the smallest
   node with that key. A node is assigned to the group of each of its pivots, so any two signatures
   within the distance threshold share at least one group.
3. Groups are split into blocks of bounded size and compared in *tiles* of one or two blocks:
   signatures select candidate pairs, which are then verified on their full sets. A tile skips
   pairs that are already connected and returns a spanning forest, never all pairs.
4. Single-block tiles run first. They connect most of a large group of near duplicates, so only
   block pairs with a node outside the group's largest component remain to be compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tripflow.llm import arrays, parcels, tasks
from tripflow.llm.components import find_component_roots
from tripflow.llm.minhash import SKETCH_SCHEMA, HammingIndex, shingle_sets
from tripflow.storage import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    release,
)

BLOCK_NODES = 1024

_SHINGLES_PER_SLOT = 1024
_SHARD_NODES = 2048
_TILE_KEYS = ("pivot", "low", "high")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``similarity``.
    Every link is verified on the full sets of 64-bit shingle hashes. The false negative rate is
    1 in 100,000 for pairs exactly at the threshold, and far lower for more similar pairs.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Returns one row per input row, even for duplicate rows or ids, and never truncates texts.
    A text that is null or has no words is never linked. ``component_id`` is null only if the
    component has no non-null id. Extra columns are ignored.
    """
    return _assign_duplicate_groups(docs, shingle_words, similarity, block_nodes).drop(
        "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group of :func:`near_duplicate_groups`.

    Ties are broken by a hash of the text, and arbitrarily between rows with the same id and text.
    Texts without words belong to no group and are all kept. All columns are preserved.
    """
    grouped = _assign_duplicate_groups(
        docs, shingle_words, similarity, BLOCK_NODES, one_per_group=True
    )
    key_col = tasks.get_unique_column_name(docs, "row_key")
    count_col = tasks.get_unique_column_name(docs, "copies")
    kept_counts = (
        grouped.filter(col("n_shingles") > 0).groupBy("row_key").agg(count_if("kept"))
    )
    duplicate_keys = materialize(
        kept_counts.toDF(key_col, count_col).filter(col(count_col) != 1)
    )
    keyed_docs = docs.withColumn(key_col, _row_key())
    unique_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys), key_col, "left_anti"
    )
    exact_duplicates = keyed_docs.join(
        broadcast_if_small(duplicate_keys.filter(col(count_col) > 1)),
        key_col,
        "left_semi",
    )
    return unique_docs.union(exact_duplicates.dropDuplicates([key_col])).drop(key_col)


def _row_key() -> Column:
    """Build a row key from the id and a hash of the text, since ids may be null or duplicated."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return concat_ws(":", doc_id, F.hex(xxhash64("text")))


def _assign_duplicate_groups(
    docs: DataFrame,
    shingle_words: int,
    similarity: float,
    block_nodes: int,
    one_per_group: bool = False,
) -> DataFrame:
    spark = docs.sparkSession
    index = HammingIndex.for_similarity(similarity)
    texts = tasks.repartition_if_small(docs.select("doc_id", "text")).withColumn(
        "row_key", _row_key()
    )
    sketch = tasks.apply_batched_udf(
        spark,
        lambda batch: index.sketch(*shingle_sets(batch, shingle_words)),
        "text",
        SKETCH_SCHEMA,
    )
    with tasks.freeing_shuffles(spark):
        sketches = materialize(tasks.with_struct_fields(texts, sketch).drop("text"))
        sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
        distinct_sets = (
            sketches.filter(col("n_shingles") > 0)
            .groupBy("set_key", "n_shingles", "signature")
            .agg(F.min(sort_key).alias("first"))
        )
        nodes, metrics = materialize_with_metrics(
            distinct_sets.withColumn("node", monotonically_increasing_id()),
            count=count("*"),
        )
        comparison = _Comparison(index, Fraction(similarity).limit_denominator())
        roots = _SimilarityJoin(
            texts, nodes, shingle_words, comparison, block_nodes
        ).roots(metrics["count"])

    labelled = _with_component_labels(nodes.select("node", "set_key", "first"), roots)
    components = labelled.groupBy("label").agg(
        F.min("first").alias("leader"), count("*")
    )
    representatives = materialize(
        components.toDF("label", "leader", "sets").filter(col("sets") > 1)
    )
    joined = sketches.join(
        labelled.join(broadcast_if_small(representatives), "label", "left"),
        "set_key",
        "left",
    )
    representative = coalesce("leader", "first", sort_key)
    id_col = "row_key" if one_per_group else "doc_id"
    is_representative = col(id_col).eqNullSafe(representative[id_col])
    component_id = representative["doc_id"].alias("component_id")
    return joined.select(
        "doc_id", "n_shingles", component_id, is_representative.alias("kept"), "row_key"
    )


def _with_component_labels(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``label`` of each node's connected component."""
    joined = members.join(broadcast_if_small(roots), "node", "left")
    return joined.withColumn("label", coalesce("root", "node")).drop("root")


@dataclass(frozen=True)
class _SimilarityJoin:
    """The Spark stages of the similarity join, which partition nodes into tiles for comparison."""

    texts: DataFrame
    nodes: DataFrame
    shingle_words: int
    comparison: "_Comparison"
    block_nodes: int

    def roots(self, node_count: int) -> DataFrame:
        """Return the component ``root`` of every ``node`` connected to a smaller one."""
        members = materialize(self._members(node_count))
        groups, group_metrics = materialize_with_metrics(
            members.groupBy("pivot").agg(
                self._blocks(F.sum(_slot_count())).alias("blocks")
            ),
            large=count_if(col("blocks") > 1),
        )
        sized_members = members.join(broadcast_if_small(groups), "pivot")
        large_group_members = sized_members.filter(col("blocks") > 1).drop("blocks")
        candidates = materialize(
            self._with_close_partner(self._single_blocks(sized_members, groups))
        )
        node_shingles = self._sets(
            candidates.select("node").union(large_group_members.select("node"))
        )
        roots = find_component_roots(self._links(candidates, node_shingles))
        if group_metrics["large"]:
            labelled = _with_component_labels(large_group_members, roots)
            layout = self._layout(labelled)
            tiles = self._with_close_partner(_block_pairs(labelled, layout))
            new_edges, edge_metrics = materialize_with_metrics(
                self._links(tiles, node_shingles), links=count("*")
            )
            if edge_metrics["links"]:
                roots, previous_roots = (
                    find_component_roots(roots.union(new_edges)),
                    roots,
                )
                release(previous_roots)
            release(layout, new_edges)
        release(members, groups, candidates, node_shingles)
        return roots

    def _members(self, node_count: int) -> DataFrame:
        """Pair each ``node`` with every smaller node that is the ``pivot`` of one of its keys."""
        index = self.comparison.index
        min_aggregator = parcels.KeyAggregator(
            node_count * index.keys_per_signature, np.minimum
        )
        parallelism = self.nodes.sparkSession.sparkContext.defaultParallelism
        shard = pmod(
            xxhash64("node"), max(parallelism, math.ceil(node_count / _SHARD_NODES))
        )
        shards = self.nodes.select(
            shard.alias("shard"), "node", "n_shingles", "signature"
        )

        def explode_keys(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            keys = index.keys(index.matrix(rows["signature"]))
            return keys.ravel(), np.repeat(rows["node"].to_numpy(), keys.shape[1])

        def build_requests(rows: pa.Table) -> pa.Table:
            return min_aggregator.ask(rows["shard"][0].as_py(), *explode_keys(rows))

        def assign_pivots(rows: pa.Table, responses: pa.Table) -> pa.Table:
            keys, nodes = explode_keys(rows)
            pivots = np.sort(
                min_aggregator.read(responses, keys, nodes).reshape(len(rows), -1)
            ).ravel()
            is_new_pair = (
                arrays.run_start_mask(pivots) | arrays.run_start_mask(nodes)
            ) & (pivots != nodes)
            members = rows.select(["node", "n_shingles"])
            members = members.take(
                np.flatnonzero(is_new_pair) // index.keys_per_signature
            )
            return members.append_column("pivot", [pivots[is_new_pair]])

        responses = min_aggregator.answer(
            shards.groupBy("shard").applyInArrow(build_requests, parcels.MESSAGE_SCHEMA)
        )
        schema = "node bigint, n_shingles bigint, pivot bigint"
        return parcels.deliver(shards, responses, assign_pivots, schema)

    def _blocks(self, slots: Column) -> Column:
        return ceil(slots / self.block_nodes)

    def _single_blocks(self, members: DataFrame, groups: DataFrame) -> DataFrame:
        """Build one tile per block, including the pivot. Each node is labelled with its own id."""
        assignments = members.select(
            "pivot", "node", _assign_block("blocks").alias("block")
        )
        block_ids = explode(sequence(lit(0), col("blocks") - 1))
        tiles = assignments.union(groups.select("pivot", "pivot", block_ids))
        block = col("block")
        return tiles.withColumns({"low": block, "high": block, "label": col("node")})

    def _layout(self, members: DataFrame) -> DataFrame:
        """Count the blocks of each group that has more than one component.

        ``settled`` counts the blocks of the ``largest`` component, ``stragglers`` the rest.
        """
        component_sizes = members.groupBy("pivot", "label").agg(
            F.sum(_slot_count()).alias("room")
        )
        block_counts = component_sizes.groupBy("pivot").agg(
            max_by("label", "room").alias("largest"),
            self._blocks(F.max("room")).alias("settled"),
            self._blocks(F.sum("room") - F.max("room")).alias("stragglers"),
        )
        return materialize(block_counts.filter(col("stragglers") > 0))

    def _with_close_partner(self, tiles: DataFrame) -> DataFrame:
        """Keep the rows with a candidate in their tile within the Hamming distance threshold."""
        with_signatures = _partition_by_tile(
            tiles.join(self.nodes.select("node", "signature"), "node")
        )
        return with_signatures.mapInArrow(
            self.comparison.close_rows, with_signatures.schema
        )

    def _sets(self, node_ids: DataFrame) -> DataFrame:
        """Compute the full ``shingles`` of the given nodes from one representative text each."""
        selected_nodes = self.nodes.join(node_ids.distinct(), "node")
        representatives = materialize(selected_nodes.select("node", "first.row_key"))
        shingle_words = self.shingle_words
        shingles = tasks.apply_batched_udf(
            node_ids.sparkSession,
            lambda batch: arrays.to_binary_array(*shingle_sets(batch, shingle_words)),
            "text",
            "binary",
        )
        texts = self.texts.join(broadcast_if_small(representatives), "row_key").select(
            "node", "text"
        )
        node_shingles = materialize(
            texts.distinct().select("node", shingles.alias("shingles"))
        )
        release(representatives)
        return node_shingles

    def _links(self, tiles: DataFrame, node_shingles: DataFrame) -> DataFrame:
        with_shingles = _partition_by_tile(tiles.join(node_shingles, "node"))
        return with_shingles.mapInArrow(
            self.comparison.forests, "node bigint, root bigint"
        )


def _block_pairs(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Build tiles for all pairs of a group's blocks, except those within its largest component.

    Nodes outside that component (``stragglers``) fill the first blocks, and only these blocks
    need to be paired with all the others.
    """
    outside_largest = col("label") != col("largest")
    straggler_blocks = col("stragglers")
    block = when(outside_largest, _assign_block("stragglers")).otherwise(
        straggler_blocks + _assign_block("settled")
    )
    pair_count = straggler_blocks + when(outside_largest, col("settled")).otherwise(0)
    other_block = explode(sequence(lit(0), pair_count - 1))
    with_layout = members.join(broadcast_if_small(layout), "pivot")
    pairs = with_layout.select(
        "pivot", "node", "label", block.alias("block"), other_block.alias("other")
    )
    tile_cols = {"low": least("block", "other"), "high": greatest("block", "other")}
    return pairs.withColumns(tile_cols).drop("other")


def _slot_count() -> Column:
    """Return the number of block slots a node occupies. Large shingle sets take several."""
    return ceil(col("n_shingles") / _SHINGLES_PER_SLOT)


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("pivot", "node"), col(block_count_col))


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)


@dataclass(frozen=True)
class _Comparison:
    """Candidate filtering and Jaccard verification within each tile."""

    index: HammingIndex
    similarity: Fraction

    def close_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the rows that belong to a candidate pair."""
        for tiles, tile_slices in tasks.iter_sorted_groups(batches, _TILE_KEYS):
            row_masks = [
                candidate_mask.any(axis=1)
                for candidate_mask in self._close_pairs(tiles, tile_slices)
            ]
            yield from tiles.filter(np.concatenate(row_masks)).to_batches()

    def forests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link each label to the smallest label connected to it by verified pairs in a tile."""
        for tiles, tile_slices in tasks.iter_sorted_groups(batches, _TILE_KEYS):
            data, offsets = arrays.to_byte_buffer(tiles["shingles"].combine_chunks())
            shingles = np.frombuffer(data, np.uint64)
            offsets = offsets // 8
            labels = tiles["label"].to_numpy()
            roots = labels.copy()
            for tile, candidate_mask in zip(
                tile_slices, self._close_pairs(tiles, tile_slices)
            ):
                tile_offsets = offsets[tile.start : tile.stop + 1]
                self._merge(
                    roots[tile],
                    candidate_mask,
                    shingles[tile_offsets[0] : tile_offsets[-1]],
                    tile_offsets - tile_offsets[0],
                )
            changed = roots != labels
            yield pa.record_batch({"node": labels[changed], "root": roots[changed]})

    def _close_pairs(
        self, tiles: pa.Table, tile_slices: list[slice]
    ) -> Iterator[np.ndarray]:
        """Yield each tile's boolean matrix of unconnected pairs within the distance threshold."""
        signatures = self.index.matrix(tiles["signature"])
        labels = tiles["label"].to_numpy()
        blocks = tiles["block"].to_numpy()
        is_single_block = tiles["low"].to_numpy() == tiles["high"].to_numpy()
        for tile in tile_slices:
            candidate_mask = labels[tile, None] != labels[tile]
            if not is_single_block[tile.start]:
                candidate_mask &= blocks[tile, None] != blocks[tile]
            left_idx, right_idx = np.nonzero(candidate_mask)
            left_idx, right_idx, tile_signatures = (
                left_idx[left_idx < right_idx],
                right_idx[left_idx < right_idx],
                signatures[tile],
            )
            for start in range(0, len(left_idx), 4096):
                left = left_idx[start : start + 4096]
                right = right_idx[start : start + 4096]
                distances = (tile_signatures[left] != tile_signatures[right]).sum(
                    axis=1, dtype=np.uint16
                )
                candidate_mask[left, right] = candidate_mask[right, left] = (
                    distances <= self.index.max_distance
                )
            yield candidate_mask

    def _merge(
        self,
        labels: np.ndarray,
        candidate_mask: np.ndarray,
        shingles: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Merge, in place, the labels of candidate pairs that meet the Jaccard threshold."""
        shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
        sizes = np.diff(offsets)
        in_row_set = np.zeros(len(shingle_ids), bool)
        for row in np.argsort(-candidate_mask.sum(axis=1)):
            candidates = np.flatnonzero(candidate_mask[row] & (labels != labels[row]))
            if not len(candidates):
                continue
            candidate_mask[candidates, row] = False
            row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
            in_row_set[row_shingles] = True
            is_shared = in_row_set[
                shingle_ids[
                    arrays.concat_ranges(offsets[candidates], sizes[candidates])
                ]
            ]
            in_row_set[row_shingles] = False
            intersection_sizes = np.add.reduceat(
                is_shared,
                arrays.lengths_to_offsets(sizes[candidates])[:-1],
                dtype=np.int64,
            )
            union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
            is_similar = (
                intersection_sizes * self.similarity.denominator
                >= union_sizes * self.similarity.numerator
            )
            labels_to_merge = np.append(labels[candidates[is_similar]], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
