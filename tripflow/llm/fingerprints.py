"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kołcz et al., 2004).

The lexicon holds the terms whose inverse document frequency (IDF) lies within a band, excluding
both stop words and typos. A digest is the hash of a document's sorted distinct lexicon terms, so
edits outside the band don't change it. A fingerprint concatenates that digest with those of many
random subsets of the lexicon (a half, a quarter and so on). An edit changes only the digests of
the affected subsets, and the fraction of matching digests measures the similarity of two texts.
"""

import math
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    md5,
    size,
    split,
    struct,
    unhex,
)

from tripflow.llm import arrays, tasks
from tripflow.storage import materialize, materialize_with_metrics, release

# Keep terms that occur in between 0.01% and 20% of documents.
IDF_BAND = (math.log(5), math.log(10_000))
# Largest lexicon to broadcast: at eight bytes per term, 160 MB per Python worker.
BROADCAST_TERMS = 20_000_000

_PUNCTUATION = string.punctuation + "«»‘’‚“”„–—…¡¿·"
_SEPARATOR = ":"
_COUNT_BATCH_BYTES = 8 * 1024**2
_NUM_BUCKETS = 15


@dataclass(frozen=True)
class IMatch:
    """A fitted I-Match model. Fingerprints are comparable only if they use the same lexicon.

    Each of the ``families`` samples half the lexicon, then half the remainder, ``halvings`` times.
    The lexicon is a broadcast of sorted term hashes, or a DataFrame if too large to broadcast.
    """

    lexicon: Broadcast | DataFrame
    families: int = 8
    halvings: int = 11

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        idf_band: tuple[float, float] = IDF_BAND,
        broadcast_terms: int = BROADCAST_TERMS,
    ) -> "IMatch":
        """Build a lexicon of the terms in ``text`` whose ``ln(N / df)`` is within ``idf_band``.

        Terms are whitespace-separated tokens, lower-cased and trimmed of punctuation. Every row
        counts as a document, including duplicate, null and empty ones. Terms that occur in only
        one document are always dropped. Regardless of corpus size, the lexicon has at most
        ``exp(idf_band[1])`` times as many terms as an average document. Above ``broadcast_terms``
        terms it is joined instead of broadcast, which produces the same fingerprints.

        To keep duplicates from making a term look too common, documents are bucketed by content,
        so all exact duplicates of a text and most near-duplicates share a bucket. A term above the
        maximum document frequency is dropped only if it also exceeds it within most buckets.
        """
        spark = docs_df.sparkSession
        num_docs = docs_df.count()
        max_doc_freq, min_doc_freq = (math.exp(-idf) for idf in idf_band)
        text = make_valid_utf8("text")
        result_type = "array<struct<term: bigint, lots: array<int>>>"
        counts = tasks.apply_batched_udf(
            spark, _count_document_frequencies, text, result_type, _COUNT_BATCH_BYTES
        )
        bucket_counts = [col("lots")[bucket] for bucket in range(_NUM_BUCKETS)]
        is_total = col("term").isNull()
        frequent_terms_df = (
            tasks.repartition_if_small(docs_df.select("text"))
            .select(counts.alias("counts"))
            .select(inline("counts"))
            .groupBy("term")
            .agg(array(*map(F.sum, bucket_counts)).alias("lots"))
            .filter(
                is_total
                | (sum(bucket_counts) >= max(2, num_docs * min_doc_freq - 1e-6))
            )
        )
        with tasks.freeing_shuffles(spark):
            term_counts_df = materialize(frequent_terms_df)
        bucket_sizes = (
            term_counts_df.filter(is_total).select(bucket_counts).first()
            or [0] * _NUM_BUCKETS
        )

        def exceeds_max_freq(count: Column, total: int) -> Column:
            return count > total * max_doc_freq + 1e-6

        votes = sum(
            exceeds_max_freq(count, total).cast("int")
            for count, total in zip(bucket_counts, bucket_sizes)
        )
        is_too_common = exceeds_max_freq(sum(bucket_counts), num_docs) & (
            votes > _NUM_BUCKETS // 2
        )
        selected_terms_df = term_counts_df.filter(~is_total & ~is_too_common).select(
            "term"
        )
        lexicon_df, metrics = materialize_with_metrics(
            selected_terms_df, terms=F.count("*")
        )
        release(term_counts_df)
        if metrics["terms"] > broadcast_terms:
            return cls(lexicon_df)
        terms = np.sort(lexicon_df.toArrow()["term"].to_numpy().view(np.uint64))
        release(lexicon_df)
        return cls(spark.sparkContext.broadcast(terms))

    def with_fingerprints(self, docs_df: DataFrame, **texts: str) -> DataFrame:
        """Add a full-text fingerprint per ``name="column"``, by default ``fingerprint="text"``.

        Identical texts get identical fingerprints, and null is treated as empty. A text with no
        lexicon terms falls back to the digest of all its terms, so such texts don't all collide.
        Other columns pass through, unless an output column has the same name.
        """
        texts = texts or {"fingerprint": "text"}
        if isinstance(self.lexicon, DataFrame):
            return self._by_join(docs_df, texts)

        def fingerprint_batch(batch: pa.Array) -> pa.Array:
            # Deduplicate texts across the batch's rows and columns so each is processed once.
            encoded = pa.concat_arrays(batch.flatten()).dictionary_encode(
                null_encoding="encode"
            )
            fingerprints = self._by_lookup(encoded.dictionary).take(encoded.indices)
            num_rows = len(batch)
            return arrays.to_struct_array(
                **{
                    name: fingerprints.slice(i * num_rows, num_rows)
                    for i, name in enumerate(texts)
                }
            )

        inputs = struct(
            *(make_valid_utf8(column).alias(name) for name, column in texts.items())
        )
        result_type = ", ".join(
            f"{tasks.quote_column_name(name)} string" for name in texts
        )
        return tasks.with_struct_fields(
            docs_df,
            tasks.apply_batched_udf(
                docs_df.sparkSession, fingerprint_batch, inputs, result_type
            ),
        )

    def _by_lookup(self, texts: pa.Array) -> pa.Array:
        (terms, offsets), lexicon = _hash_distinct_terms(texts), self.lexicon.value
        indices = np.searchsorted(lexicon, terms)
        in_lexicon = indices < len(lexicon)
        in_lexicon[in_lexicon] = lexicon[indices[in_lexicon]] == terms[in_lexicon]
        matched = terms[in_lexicon], arrays.lengths_to_offsets(in_lexicon)[offsets]
        return _compute_fingerprints(
            *matched, _full_digests(terms, offsets), self.families, self.halvings
        )

    def _by_join(self, docs_df: DataFrame, texts: dict[str, str]) -> DataFrame:
        """Fingerprint each distinct text once and join the results back to the input rows."""
        valid_texts = [
            coalesce(make_valid_utf8(column), lit("")) for column in texts.values()
        ]
        fingerprints_df = self._fingerprint_table(
            docs_df.select(explode(array(*valid_texts)).alias("text"))
        )
        temp_cols = {}
        placeholders = dict.fromkeys(texts, lit(None))
        for name, text in zip(texts, valid_texts):
            temp_col = temp_cols[name] = tasks.get_unique_column_name(
                docs_df.withColumns(placeholders), "found"
            )
            lookup_df = fingerprints_df.select(
                struct("key", "fingerprint").alias(temp_col)
            )
            docs_df = docs_df.join(
                lookup_df, _text_key(text) == col(temp_col)["key"], "left"
            )
        output_cols = {
            name: col(temp_col)["fingerprint"] for name, temp_col in temp_cols.items()
        }
        return docs_df.withColumns(output_cols).drop(*temp_cols.values())

    def _fingerprint_table(self, texts: DataFrame) -> DataFrame:
        """Return the join ``key`` and ``fingerprint`` of each distinct ``text``."""
        spark = texts.sparkSession
        subset_params = (self.families, self.halvings)

        def fingerprint_batch(batch: pa.Array) -> pa.Array:
            term_lists = batch.field("known")
            offsets = arrays.lengths_to_offsets(
                pc.list_value_length(term_lists).fill_null(0).to_numpy()
            )
            matched = arrays.sort_unique_segments(
                term_lists.flatten().to_numpy().view(np.uint64), offsets
            )
            return _compute_fingerprints(
                *matched, batch.field("whole").to_pylist(), *subset_params
            )

        hashed = tasks.apply_batched_udf(
            spark, _build_term_lists, "text", "terms array<bigint>, whole string"
        )
        keyed_df = tasks.with_struct_fields(
            texts.withColumn("key", _text_key(col("text"))), hashed
        )
        with tasks.freeing_shuffles(spark):
            distinct_df = materialize(keyed_df.drop("text").dropDuplicates(["key"]))
            # Frequent terms can skew this join; adaptive query execution splits their partitions.
            matched_terms_df = (
                distinct_df.select("key", explode("terms").alias("term"))
                .join(self.lexicon, "term", "left_semi")
                .groupBy("key")
                .agg(collect_list("term").alias("known"))
            )
            joined_df = distinct_df.drop("terms").join(matched_terms_df, "key", "left")
            fingerprint = tasks.apply_batched_udf(
                spark, fingerprint_batch, struct("known", "whole"), "string"
            )
            fingerprints_df = materialize(
                joined_df.select("key", fingerprint.alias("fingerprint"))
            )
        release(distinct_df)
        return fingerprints_df


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the number of shared digests divided by the larger non-empty digest count (0 to 1)."""
    digests = [array_remove(split(side, _SEPARATOR), "") for side in (left, right)]
    return size(array_intersect(*digests)) / greatest(*map(size, digests))


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the term hashes of each text in document order, with their offsets."""

    def normalize(words: pa.Array) -> pa.Array:
        return pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)

    return arrays.hash_words(texts, normalize)


def _hash_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct term hashes of each text, with their offsets."""
    return arrays.sort_unique_segments(*_hash_terms(texts))


def _build_term_lists(texts: pa.Array) -> pa.Array:
    """Return each text's distinct term hashes (``terms``) and their combined digest (``whole``)."""
    terms, offsets = _hash_distinct_terms(texts)
    term_lists = arrays.to_list_array(terms.view(np.int64), offsets)
    return arrays.to_struct_array(
        terms=term_lists, whole=pa.array(_full_digests(terms, offsets))
    )


def _text_key(text: Column) -> Column:
    return unhex(md5(text))


def _count_document_frequencies(texts: pa.Array) -> pa.Array:
    """Count the batch's document frequencies per bucket, returning them all in the first row.

    The last entry has a null term and holds the total number of texts in each bucket.
    """
    hashed = _hash_terms(texts)
    buckets, (terms, offsets) = _assign_buckets(*hashed), arrays.sort_unique_segments(
        *hashed
    )
    vocabulary, term_ids = _factorize_terms(terms)
    bin_ids = term_ids.astype(np.int64) * _NUM_BUCKETS + np.repeat(
        buckets, np.diff(offsets)
    )
    totals_start = len(vocabulary) * _NUM_BUCKETS
    counts = np.bincount(
        np.append(bin_ids, totals_start + buckets),
        minlength=totals_start + _NUM_BUCKETS,
    ).astype(np.int32)
    term_counts = arrays.to_struct_array(
        term=pa.concat_arrays(
            [pa.array(vocabulary.view(np.int64)), pa.nulls(1, pa.int64())]
        ),
        lots=arrays.to_list_array(counts, np.arange(0, len(counts) + 1, _NUM_BUCKETS)),
    )
    return arrays.to_list_array(
        term_counts, np.array([0, *[len(term_counts)] * len(texts)])
    )


def _assign_buckets(terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket each text by the MinHash of its word bigrams, which is stable under most edits."""
    non_empty = np.flatnonzero(np.diff(offsets))
    prev_hashes = np.roll(arrays.mix64(terms), 1)
    prev_hashes[offsets[non_empty]] = 0
    min_hashes = np.zeros(len(offsets) - 1, np.uint64)
    min_hashes[non_empty] = np.minimum.reduceat(
        arrays.mix64(prev_hashes ^ terms), offsets[non_empty]
    )
    return (min_hashes % np.uint64(_NUM_BUCKETS)).astype(np.int64)


def _compute_fingerprints(
    terms: np.ndarray,
    offsets: np.ndarray,
    fallbacks: list[str],
    families: int,
    halvings: int,
) -> pa.Array:
    """Fingerprint each text's sorted lexicon terms, using its fallback digest if it has none."""
    digests = [
        [
            digest or fallback
            for digest, fallback in zip(_subset_digests(terms, offsets), fallbacks)
        ]
    ]
    num_texts, (vocabulary, term_ids) = len(fallbacks), _factorize_terms(terms)
    row_ids = np.repeat(np.arange(num_texts), np.diff(offsets))
    for salt in arrays.mix64(np.arange(families)):
        # A term's halving level is the number of trailing zero bits in its salted hash.
        hashes = arrays.mix64(vocabulary ^ salt).astype(np.uint32)
        levels = np.bitwise_count(~hashes & (hashes - np.uint32(1))).take(term_ids)
        terms_by_level = terms.take(np.argsort(levels, kind="stable"))
        bin_ids = levels.astype(np.int64) * num_texts + row_ids
        bin_offsets = arrays.lengths_to_offsets(
            np.bincount(bin_ids, minlength=halvings * num_texts)
        )
        for level in range(halvings):
            bounds = bin_offsets[level * num_texts : (level + 1) * num_texts + 1]
            digests.append(
                _subset_digests(
                    terms_by_level[bounds[0] : bounds[-1]],
                    bounds - bounds[0],
                    len(digests),
                )
            )
    return pa.array(map(_SEPARATOR.join, zip(*digests)), pa.string())


def _factorize_terms(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the terms, returning the distinct values and each term's index."""
    encoded = pa.array(terms).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _full_digests(terms: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Hash each text's terms, producing a digest even if it has none."""
    return [
        xxhash.xxh3_64_hexdigest(terms[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


def _subset_digests(
    terms: np.ndarray, offsets: np.ndarray, subset_id: int = 0
) -> list[str]:
    """Hash each text's terms, seeded by ``subset_id``. Texts with no terms get an empty string."""
    data = terms.tobytes()
    bounds = pairwise((offsets * terms.itemsize).tolist())
    digest = xxhash.xxh3_64_hexdigest
    return [
        digest(data[start:end], subset_id) if start < end else ""
        for start, end in bounds
    ]
