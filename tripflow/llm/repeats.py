"""Exact substring deduplication: use suffix arrays to remove passages seen in earlier documents.

A whole corpus has too many suffixes to sort on one machine, and shuffling them all would move many
times its size. Instead, the texts are shuffled into shards once and processed in three passes:

1. Count the anchors in each shard (see :mod:`~tripflow.llm.fragments`). A window whose anchor is
   unique in the corpus cannot be a duplicate, which rules out most of the text.
2. Bucket the remaining fragments by anchor. Each bucket sorts their suffixes by bucket-pointer
   refinement to find the earliest document that contains each window.
3. Send the matches back to the shards, which remove the duplicate spans from their texts.

Hashes are used only for partitioning; duplicates are identified by comparing bytes. To avoid skew,
each shard deduplicates its fragments before sending them, and windows with a very common anchor
are partitioned by a hash of all their bytes.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tripflow.llm import arrays, parcels, tasks
from tripflow.llm.fragments import Shard, WindowSizes, find_first_occurrences
from tripflow.llm.suffixes import GRAM_BYTES, sort_suffixes
from tripflow.shipping import ship_library

SHARD_BYTES = 4 * 1024**2
COMMON_ANCHOR = 4096

_SORT_BATCH_SIZE = 64 * 1024
_SPANS_TYPE = ArrayType(StructType().add("start", "long").add("end", "long"))
_RESULT_SCHEMA = (
    StructType()
    .add("n_bytes", "long")
    .add("removed_spans", _SPANS_TYPE)
    .add("kept_bytes", "binary")
)
# A run of windows at ``start`` inherits the duplicate flags of the run at ``source``, or is a
# known duplicate if ``source`` is ``_REPEATED``.
_MATCH_DTYPE = np.dtype(
    [("start", np.int64), ("windows", np.int64), ("source", np.int64)]
)
_REPEATED = -1


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    shard_bytes: int = SHARD_BYTES,
    common_anchor: int = COMMON_ANCHOR,
) -> DataFrame:
    """Replace ``text`` with the columns ``n_bytes``, ``removed_spans`` and ``kept_bytes``.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs in a
    document with a smaller ``doc_id``. Spans are maximal half-open intervals ``[start, end)``.
    With ``whole_characters`` they shrink to character boundaries.

    Returns one row per input row. Null text is treated as empty, and long texts are not truncated.
    Rows with the same id are not deduplicated against each other, and null ids sort last. Other
    columns pass through, unless their names collide with a result column.
    """
    if min_bytes < GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {GRAM_BYTES}.")
    ship_library(docs.sparkSession)
    docs = docs.drop(*_RESULT_SCHEMA.names)
    stats = docs.groupBy(xxhash64("doc_id", "text")).agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + GRAM_BYTES).alias("size"),
        count("*").alias("rows"),
    )
    max_dup_expr = F.max(when(col("rows") > 1, col("size")))
    size, max_dup_bytes = (
        value or 0 for value in stats.agg(F.sum("size"), max_dup_expr).first()
    )
    n_shards = max(
        docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / shard_bytes)
    )
    window_sizes = WindowSizes(min_bytes)
    anchor_counter = parcels.KeyAggregator(
        2 * size // window_sizes.per_fragment, np.add
    )
    finder = _RepeatFinder(
        window_sizes, n_shards, anchor_counter, common_anchor, whole_characters
    )
    if max_dup_bytes <= shard_bytes:
        return finder.run(docs)

    # Rows with the same id and text would skew one shard, so deduplicate and join the results back.
    join_key = tasks.get_unique_column_name(docs, "row_key")
    keyed_df = docs.withColumn(
        join_key, struct("doc_id", sha2("text", 256).alias("digest"))
    )
    result_df = finder.run(keyed_df.select("doc_id", "text", join_key).distinct()).drop(
        "doc_id"
    )
    return keyed_df.drop("text").join(result_df, join_key).drop(join_key)


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, at character boundaries.

    Documents whose entire text is removed are dropped. Null and empty texts are left unchanged.
    """
    columns = docs.columns
    text_idx = [name.lower() for name in columns].index("text")
    aliases = [
        name if name.lower() in ("doc_id", "text") else f"c{i}"
        for i, name in enumerate(columns)
    ]
    flagged_df = docs.toDF(*aliases).withColumn("has_text", col("text").isNotNull())
    deduped_df = find_repeats(flagged_df, min_bytes, whole_characters=True)
    result_df = deduped_df.filter((length("kept_bytes") > 0) | (col("n_bytes") == 0))
    clean_text = when(col("has_text"), col("kept_bytes").cast("string"))
    return result_df.select(
        *aliases[:text_idx], clean_text, *aliases[text_idx + 1 :]
    ).toDF(*columns)


@dataclass(frozen=True)
class _RepeatFinder:
    """Runs the three deduplication passes, using as many fragment buckets as ``shards``."""

    windows: WindowSizes
    shards: int
    occurrences: parcels.KeyAggregator
    common_anchor: int
    whole_characters: bool

    def run(self, docs: DataFrame) -> DataFrame:
        passthrough = [
            i for i, name in enumerate(docs.columns) if name.lower() != "text"
        ]
        sharded_df = docs.select(
            pmod(xxhash64("doc_id", "text"), self.shards).alias("shard"),
            col("doc_id").cast("bigint").alias("doc_id"),
            col("text").cast("binary").alias("text"),
            *(
                col(tasks.quote_column_name(docs.columns[i])).alias(f"c{i}")
                for i in passthrough
            ),
        )
        requests = sharded_df.groupBy("shard").applyInArrow(
            lambda rows: self.count_anchors(rows), parcels.MESSAGE_SCHEMA
        )
        fragments = parcels.deliver(
            sharded_df,
            self.occurrences.answer(requests),
            lambda rows, responses: self.send_fragments(rows, responses),
            f"{parcels.MESSAGE_SCHEMA}, settled boolean",
        )
        matches = fragments.groupBy("receiver").applyInArrow(
            lambda msgs: self.judge_bucket(msgs), parcels.MESSAGE_SCHEMA
        )
        schema = StructType([*sharded_df.schema[3:], *_RESULT_SCHEMA])
        result = parcels.deliver(
            sharded_df, matches, lambda rows, msgs: self.cut(rows, msgs), schema
        )
        return result.toDF(
            *(docs.columns[i] for i in passthrough), *_RESULT_SCHEMA.names
        )

    @property
    def fragment(self) -> np.dtype:
        """The dtype of a shuffled fragment. Within a bucket, equal windows share a ``cell``."""
        location_fields = [
            ("doc_id", np.int64),
            ("start", np.uint32),
            ("cell", np.uint8),
        ]
        return np.dtype([*location_fields, ("content", self.windows.content)])

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        shard = Shard(rows, self.windows)
        _, counts, anchors = shard.fragments()
        return self.occurrences.ask(shard.number, anchors, np.ones_like(counts))

    def send_fragments(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Build messages of candidate duplicate fragments, plus one of locally resolved matches."""
        shard = Shard(rows, self.windows)
        starts, counts, anchors = shard.fragments()
        freqs = self.occurrences.read(responses, anchors, np.ones_like(counts))
        starts, counts, anchors, freqs = (
            a[freqs > 1] for a in (starts, counts, anchors, freqs)
        )
        is_first, unique_fragments, fragment_matches = self._distinct(
            shard, starts, counts
        )
        is_hot = freqs[is_first] >= self.common_anchor

        hot_starts = arrays.concat_ranges(
            starts[is_first][is_hot], counts[is_first][is_hot]
        )
        _, hot_windows, window_matches = self._distinct(
            shard, hot_starts, np.ones_like(hot_starts)
        )
        weights = arrays.mix64(np.arange(self.windows.length))
        hashes = np.einsum(
            "ij,j", hot_windows["content"]["text"][:, : len(weights)], weights
        )

        partition_keys = np.concatenate(
            (anchors[is_first][~is_hot], arrays.mix64(hashes))
        )
        fragments = np.concatenate((unique_fragments[~is_hot], hot_windows))
        fragments["cell"] = partition_keys >> np.uint64(56)
        payloads = parcels.group_by_receiver(
            partition_keys % np.uint64(self.shards), fragments
        )
        payloads.append(
            (shard.number, np.concatenate((fragment_matches, window_matches)))
        )
        is_last = np.arange(len(payloads)) == len(payloads) - 1
        return parcels.build_message_table(shard.number, payloads).append_column(
            "settled", [is_last]
        )

    def _distinct(
        self, shard: Shard, starts: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deduplicate fragments within a shard.

        Returns a mask of first occurrences, those fragments, and match records for the duplicates.
        """
        contents = shard.contents(starts, counts)
        doc_ids = shard.ids[shard.row_at(starts)]
        first_idx = find_first_occurrences(contents)
        is_first = first_idx == np.arange(len(first_idx))
        fragments = np.zeros(is_first.sum(), self.fragment)
        fragments["doc_id"], fragments["start"] = doc_ids[is_first], starts[is_first]
        fragments["content"] = contents[is_first]
        sources = np.where(doc_ids > doc_ids[first_idx], _REPEATED, starts[first_idx])
        return is_first, fragments, _build_matches(starts, counts, sources)[~is_first]

    def judge_bucket(self, messages: pa.Table) -> pa.Table:
        """Build replies to the shards with the runs of windows found in an earlier document."""
        replies = []
        chunks = [np.empty(0, self.fragment)]
        senders = [0]
        for row in messages.to_pylist():
            if row["settled"]:
                replies.append(
                    (row["sender"], parcels.unpack_records(row["parcel"], _MATCH_DTYPE))
                )
            else:
                chunks.append(parcels.unpack_records(row["parcel"], chunks[0].dtype))
                senders.append(row["sender"])
        fragments = np.concatenate(chunks)
        senders = np.repeat(senders, list(map(len, chunks)))

        # The last column is a False sentinel that separates the runs of different fragments.
        is_duplicate = np.zeros((len(fragments), self.windows.per_fragment + 1), bool)
        cell_order = np.argsort(fragments["cell"], kind="stable")
        cell_sizes = np.bincount(fragments["cell"])
        cell_starts = arrays.lengths_to_offsets(cell_sizes)
        for cells in arrays.batch_slices(
            cell_sizes * self.windows.length, _SORT_BATCH_SIZE
        ):
            batch_idx = cell_order[cell_starts[cells.start] : cell_starts[cells.stop]]
            is_duplicate[batch_idx, :-1] = self._repeated_windows(fragments[batch_idx])

        starts, ends = arrays.find_true_runs(is_duplicate.ravel())
        fragment_idx, offsets = np.divmod(starts, is_duplicate.shape[1])
        matches = _build_matches(
            fragments["start"][fragment_idx] + offsets, ends - starts, _REPEATED
        )
        replies += parcels.group_by_receiver(senders[fragment_idx], matches)
        return parcels.build_message_table(messages["receiver"][0].as_py(), replies)

    def _repeated_windows(self, fragments: np.ndarray) -> np.ndarray:
        """Return a ``[fragment, window]`` mask of windows that also occur under a smaller id."""
        sentinel = np.iinfo(np.int64).max
        first_idx, inverse = np.unique(
            find_first_occurrences(fragments["content"]), return_inverse=True
        )
        contents = fragments["content"][first_idx]
        min_doc_ids = np.full(len(first_idx), sentinel)
        np.minimum.at(min_doc_ids, inverse, fragments["doc_id"])

        counts = contents["windows"]
        sizes = counts + self.windows.length - 1
        text = contents["text"][np.arange(contents["text"].shape[1]) < sizes[:, None]]
        _, pointers = sort_suffixes(text, self.windows.length)
        buckets = pointers[
            arrays.concat_ranges(arrays.lengths_to_offsets(sizes)[:-1], counts)
        ]
        bucket_min_ids = np.full(len(text), sentinel)
        np.minimum.at(bucket_min_ids, buckets, np.repeat(min_doc_ids, counts))

        window_min_ids = np.full((len(first_idx), self.windows.per_fragment), sentinel)
        window_min_ids[np.arange(window_min_ids.shape[1]) < counts[:, None]] = (
            bucket_min_ids[buckets]
        )
        return window_min_ids[inverse] < fragments["doc_id"][:, None]

    def cut(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        shard = Shard(rows, self.windows)
        matches = [
            parcels.unpack_records(payload, _MATCH_DTYPE)
            for payload in messages["parcel"].to_pylist()
        ]
        starts, ends = self._spans(shard, np.concatenate(matches))
        bounds = np.concatenate(
            ([0], np.column_stack((starts, ends)).ravel(), [len(shard.data)])
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        span_offsets = np.searchsorted(starts, shard.offsets)
        new_offsets = (
            shard.offsets - arrays.lengths_to_offsets(ends - starts)[span_offsets]
        )
        doc_starts = shard.offsets[shard.row_at(starts)]
        spans = arrays.to_struct_array(start=starts - doc_starts, end=ends - doc_starts)
        return (
            shard.rows.drop_columns(["shard", "doc_id", "text"])
            .append_column("n_bytes", [np.diff(shard.offsets)])
            .append_column("removed_spans", arrays.to_list_array(spans, span_offsets))
            .append_column(
                "kept_bytes", arrays.to_binary_array(shard.data[keep_mask], new_offsets)
            )
        )

    def _spans(
        self, shard: Shard, matches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each text's duplicate windows into maximal spans and return their bounds."""
        is_dup = np.zeros(len(shard.data), bool)
        direct = matches[matches["source"] == _REPEATED]
        for batch in arrays.batch_slices(direct["windows"], _SORT_BATCH_SIZE):
            is_dup[
                arrays.concat_ranges(direct["start"][batch], direct["windows"][batch])
            ] = True
        # Propagate twice: a fragment may reference another whose individual windows are references.
        reference_passes = np.tile(matches[matches["source"] != _REPEATED], (2, 1))
        for references in reference_passes:
            for batch in arrays.batch_slices(references["windows"], _SORT_BATCH_SIZE):
                targets, counts, sources = (
                    references[name][batch] for name in _MATCH_DTYPE.names
                )
                is_dup[arrays.concat_ranges(targets, counts)] = is_dup[
                    arrays.concat_ranges(sources, counts)
                ]

        starts, ends = arrays.find_true_runs(is_dup)
        ends = ends + self.windows.length - 1
        is_span_start = arrays.run_start_mask(shard.row_at(starts))
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        if self.whole_characters:
            is_continuation = np.append(shard.data & 0xC0 == 0x80, False)
            for _ in range(3):
                starts = starts + is_continuation[starts]
                ends = ends - is_continuation[ends]
        return starts, ends


def _build_matches(
    starts: np.ndarray, counts: np.ndarray, sources: np.ndarray | int
) -> np.ndarray:
    matches = np.empty(len(starts), _MATCH_DTYPE)
    matches["start"], matches["windows"], matches["source"] = starts, counts, sources
    return matches
