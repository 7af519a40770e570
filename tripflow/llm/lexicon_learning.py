"""Learn the terms and weights of a toxicity lexicon from labelled documents.

Spark counts the words and word stems of a sample by label. A term's weight depends on the
confidence, given these counts, that its association with toxic texts is not due to chance. The
weights of high-confidence terms are then fitted by logistic regression. Each document is scored
with leave-one-out counts to avoid overfitting to the many rare words in the toxic examples.
"""

from collections.abc import Iterator, Sequence
from itertools import compress, islice, pairwise, product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from tripflow.llm import arrays, tasks
from tripflow.llm.folding import fold_texts
from tripflow.llm.minhash import shingle_sets
from tripflow.llm.toxicity import (
    HARMLESS_PHRASES,
    Lexicon,
    length_factor,
    logistic,
    pattern,
)
from tripflow.storage import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    release,
)

_STEM_LENGTHS = (4, 5, 6)
# Fraction of texts that are toxic among those with an explicit insult, and with a borderline term.
_PURITIES = np.array([0.8, 0.4])
# The prior assumes that about one term in a thousand falls into either category.
_PRIOR_LOG_ODDS = -7.0
# Log-odds boost for seed terms, and their default weight when there are no labels to fit on.
_SEED_LOG_ODDS, _SEED_WEIGHT = 7.0, 3.0
_MIN_CONFIDENCE = 0.1
_CANDIDATE_WEIGHTS = (0, 1, 2, 3, 4.5, 6.5, 9, 13, 19)
_LENGTH_PIVOTS = (25, 100, 400, 2000)
_DUPLICATE_SKETCH_SIZE = 4
# Minimum Jaccard similarity of five-word shingles for two texts to count as near-duplicates.
_DUPLICATE_SIMILARITY = 0.8


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
    exceptions: Sequence[str] = HARMLESS_PHRASES,
    seeds: Sequence[str] = (),
) -> Lexicon:
    """Learn at most ``max_terms`` terms from at most ``max_examples`` labelled documents.

    ``seeds``, such as :data:`~tripflow.llm.toxicity.INSULTS`, are additional terms with a 50% prior
    probability of being toxic. The labels update that prior as they do for any other term.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) columns. Documents are sampled by a hash of the
    id. Null ids and labels are skipped, and an id with conflicting labels counts as toxic. Exact
    and near-duplicate texts count once. Unless both classes are present, the lexicon contains only
    the seeds, weighted so that two matches flag a short text as toxic. Other columns are ignored.
    """
    with tasks.freeing_shuffles(docs.sparkSession):
        materialized, metrics = _sample_examples(docs, labels, max_examples)
        brevity_log_odds = when(
            col("toxic"), log(_brevity_weight() / lit(metrics["brevity"]))
        )
        sample = materialized.withColumn("blame", coalesce(brevity_log_odds, lit(0.0)))
        prior, term_stats = metrics["toxic"] / max(metrics["rows"], 1), {}
        lexicon = Lexicon(dict.fromkeys(seeds, _SEED_WEIGHT), exceptions=exceptions)
        if 0 < prior < 1:
            term_stats = _select_candidate_terms(
                sample, prior, max_terms, exceptions, seeds
            )
        if term_stats:
            examples = _count_term_matches(sample, list(term_stats), exceptions)
            lexicon = Lexicon(*_fit_weights(term_stats, prior, examples), exceptions)
    release(materialized)
    return lexicon


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, dict]:
    """Sample up to ``max_examples`` rows of ``doc_id``, ``text`` and ``toxic``, with metrics."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic").cast("int") > 0).alias("toxic")
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    sketch = tasks.apply_batched_udf(
        docs.sparkSession, _smallest_shingles, "text", "array<bigint>"
    )
    texts = materialize(
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("marks", sketch)
    )
    toxic_length = when(col("toxic"), F.length("text"))
    sample_with_metrics = materialize_with_metrics(
        texts.drop("marks").join(_find_near_duplicates(texts), "doc_id", "left_anti"),
        rows=count("*"),
        toxic=count_if("toxic"),
        brevity=try_divide(
            F.sum(toxic_length * _brevity_weight()), F.sum(toxic_length)
        ),
    )
    release(sampled_labels, texts)
    return sample_with_metrics


def _find_near_duplicates(texts: DataFrame) -> DataFrame:
    """Return the ids of texts that are near-duplicates of an earlier text with the same label.

    The sketch hashes in ``marks`` only generate candidates, which are then verified.
    """
    sketch_hashes = texts.select("doc_id", "toxic", explode("marks").alias("mark"))
    group_size = count("*").over(Window.partitionBy("mark", "toxic"))
    candidates = sketch_hashes.withColumn("sharing", group_size).filter(
        col("sharing") > 1
    )
    shingles = tasks.apply_batched_udf(
        texts.sparkSession, _all_shingles, "text", "array<bigint>"
    )
    return (
        candidates.join(texts.select("doc_id", "text"), "doc_id")
        .select("doc_id", "mark", "toxic", shingles.alias("shingles"))
        .repartition("mark", "toxic")
        .sortWithinPartitions("mark", "toxic", "doc_id")
        .mapInArrow(_verify_duplicates, texts.select("doc_id").schema)
    )


def _verify_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield near-duplicate ids by comparing each full shingle set with those kept in its group."""
    current_key, unique_sets, inverted_index = None, [], {}
    for batch in batches:
        duplicate_rows = []
        for row, key in enumerate(
            zip(batch["mark"].to_pylist(), batch["toxic"].to_pylist())
        ):
            if key != current_key:
                current_key, unique_sets, inverted_index = key, [], {}
            shingles = batch["shingles"][row].values.to_numpy()
            postings = [
                inverted_index.get(shingle, ()) for shingle in shingles.tolist()
            ]
            # Prefix filter: a match must share one of any this many shingles, so probe the rarest.
            rarest = sorted(postings, key=len)[
                : len(shingles) - int(_DUPLICATE_SIMILARITY * len(shingles)) + 1
            ]
            if any(
                _is_near_duplicate(shingles, unique_sets[i])
                for i in set().union(*rarest)
            ):
                duplicate_rows.append(row)
            else:
                new_posting = (len(unique_sets),)
                inverted_index.update(
                    zip(shingles.tolist(), (ids + new_posting for ids in postings))
                )
                unique_sets.append(shingles.copy())
        yield batch.select(["doc_id"]).take(pa.array(duplicate_rows, pa.int64()))


def _is_near_duplicate(left: np.ndarray, right: np.ndarray) -> bool:
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    return overlap / (len(left) + len(right) - overlap) >= _DUPLICATE_SIMILARITY


def _brevity_weight() -> Column:
    """Weight shorter texts higher, as each of their words is likelier to explain a toxic label."""
    return 1 / sqrt(F.length("text") + 30)


def _all_shingles(texts: pa.Array) -> pa.Array:
    shingles, offsets = shingle_sets(texts, 5)
    return arrays.to_list_array(shingles.view(np.int64), offsets)


def _smallest_shingles(texts: pa.Array) -> pa.Array:
    """Return each text's bottom-k sketch. Near-duplicates almost certainly share a hash in it."""
    return pc.list_slice(_all_shingles(texts), 0, _DUPLICATE_SKETCH_SIZE)


def _mask_exceptions(texts: pa.Array, exceptions: Sequence[str]) -> list[str]:
    """Normalize the texts and replace exception phrases with spaces."""
    normalized, offsets = fold_texts(arrays.to_strings(texts))
    for phrase in map(pattern, exceptions):
        normalized = normalized.replace(phrase, " " * len(phrase))
    return [normalized[start:end] for start, end in pairwise(offsets.tolist())]


def _stems(words: Sequence[str]) -> list[str]:
    return [
        word[:length] + "*"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    ]


def _select_candidate_terms(
    sample: DataFrame,
    prior: float,
    max_terms: int,
    exceptions: Sequence[str],
    seeds: Sequence[str],
) -> dict[str, tuple[int, int, float]]:
    """Select the seeds and up to ``max_terms`` other terms with the strongest toxicity evidence.

    Each term maps to its toxic document count, its clean document count, and a log-odds adjustment
    for the brevity of its toxic documents and for being a seed.
    """
    seed_patterns = {
        text.strip() + "*" * seed.endswith("*"): text
        for seed in seeds
        if (text := pattern(seed)).strip()
    }

    def extract_terms(text: str) -> list[str]:
        words = list(set(text.split()))
        return list(
            {
                *words,
                *_stems(words),
                *(s for s in seed_patterns if seed_patterns[s] in text),
            }
        )

    def extract_terms_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_terms, _mask_exceptions(texts, exceptions)),
            pa.list_(pa.string()),
        )

    terms = tasks.apply_batched_udf(
        sample.sparkSession, extract_terms_batch, "text", "array<string>"
    )
    toxic, clean = col("toxic"), col("clean")
    term_counts = (
        tasks.repartition_if_small(sample)
        .select("toxic", "blame", terms.alias("terms"))
        .select("toxic", "blame", explode("terms").alias("term"))
        .groupBy("term")
        .agg(count_if(toxic), count_if(~toxic), F.round(F.sum("blame"), 6))
        .toDF("term", "toxic", "clean", "blame")
    )
    evidence = (
        toxic * toxic_llr + clean * clean_llr
        for toxic_llr, clean_llr in _log_odds_per_document(prior).T.tolist()
    )
    scored_terms = term_counts.withColumn(
        "evidence", greatest(*evidence) + col("blame")
    )
    is_seed = col("term").isin(list(seed_patterns))
    ranked_terms = scored_terms.filter(
        is_seed | expr("toxic > 1 AND evidence > 0")
    ).orderBy(is_seed.desc(), desc("evidence"), "term")
    term_stats = {
        row.term: row[1:4]
        for row in ranked_terms.limit(max_terms + len(seed_patterns)).collect()
    }
    seed_stats = {term: term_stats.pop(term, (0, 0, 0.0)) for term in seed_patterns}
    return dict(islice(term_stats.items(), max_terms)) | {
        term: (*counts, adjustment + _SEED_LOG_ODDS)
        for term, (*counts, adjustment) in seed_stats.items()
    }


def _log_odds_per_document(prior: float) -> np.ndarray:
    """Return the log-likelihood ratios (LLRs) of a toxic and a clean document at each purity."""
    purities = np.maximum(_PURITIES, prior**0.5)
    return np.log([purities / prior, (1 - purities) / (1 - prior)])


def _count_term_matches(
    sample: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> pa.Table:
    """Collect each example's ``toxic`` label, ``words`` count and per-term ``matches`` counts."""
    id_lexicon = Lexicon(
        {term: n for n, term in enumerate(terms, 1)}, exceptions=exceptions
    )

    def count_matches(texts: pa.Array) -> pa.Array:
        word_counts, rows, term_ids = id_lexicon.matches(texts)
        pairs, counts = np.unique(
            rows * len(terms) + term_ids.astype(int) - 1, return_counts=True
        )
        rows, term_ids = np.divmod(pairs, len(terms))
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        matches = arrays.to_list_array(
            arrays.to_struct_array(term=term_ids, count=counts), offsets
        )
        return arrays.to_struct_array(words=word_counts, matches=matches)

    schema = "words bigint, matches array<struct<term: bigint, count: bigint>>"
    match_stats = tasks.apply_batched_udf(
        sample.sparkSession, count_matches, "text", schema
    )
    return (
        tasks.with_struct_fields(tasks.repartition_if_small(sample), match_stats)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )


def _fit_weights(
    term_stats: dict[str, tuple[int, int, float]], prior: float, examples: pa.Table
) -> tuple[dict[str, float], float, int]:
    """Fit the term weights, bias and length normalization pivot by grid search."""
    term_to_id = {term: term_id for term_id, term in enumerate(term_stats)}
    # A match takes the highest confidence among its term and that term's stems.
    related_ids = np.repeat(
        np.arange(len(term_stats))[:, None], len(_STEM_LENGTHS) + 1, axis=1
    )
    for term, term_id in term_to_id.items():
        for column, stem in enumerate(_stems([term.removesuffix("*")])):
            related_ids[term_id, column] = term_to_id.get(stem, term_id)
    doc_llrs = _log_odds_per_document(prior)
    stats = np.array(list(term_stats.values()))
    log_odds = (_PRIOR_LOG_ODDS + stats[:, :2] @ doc_llrs + stats[:, 2:])[
        related_ids
    ].max(axis=1)

    is_toxic = examples["toxic"].to_numpy()
    matches = examples["matches"].combine_chunks()
    rows = matches.value_parent_indices().to_numpy()
    term_ids, counts = (field.to_numpy() for field in matches.flatten().flatten())
    doc_evidence = (
        doc_llrs[np.where(is_toxic, 0, 1)] + examples["blame"].to_numpy()[:, None]
    )
    leave_one_out = _to_confidence(log_odds[term_ids] - doc_evidence[rows])
    features = np.array(
        [
            np.bincount(rows, counts * confidence, len(is_toxic))
            for confidence in leave_one_out.T
        ]
    )
    word_counts = examples["words"].to_numpy()

    def evaluate_params(
        pivot: int, *coefs: float
    ) -> tuple[float, float, int, tuple[float, ...]]:
        logits = np.dot(coefs, features) * length_factor(word_counts, pivot)
        bias = _fit_bias(logits, is_toxic)
        loss = np.logaddexp(0, np.where(is_toxic, -1, 1) * (logits + bias)).sum()
        return loss + 0.1 * sum(coefs), bias, pivot, coefs

    _, bias, pivot, coefs = min(
        starmap(
            evaluate_params,
            product(_LENGTH_PIVOTS, _CANDIDATE_WEIGHTS, _CANDIDATE_WEIGHTS),
        )
    )
    weights = (_to_confidence(log_odds) @ coefs).round(2)
    # Prune terms weighted no higher than one of their stems, since they cannot affect any score.
    max_stem_weights = np.where(
        related_ids == related_ids[:, -1:], 0, weights[related_ids]
    ).max(axis=1)
    term_weights = compress(
        zip(term_stats, weights.tolist()), weights > max_stem_weights
    )
    return dict(term_weights), bias, pivot


def _to_confidence(log_odds: np.ndarray) -> np.ndarray:
    probs = logistic(log_odds)
    return probs * (probs >= _MIN_CONFIDENCE)


def _fit_bias(logits: np.ndarray, is_toxic: np.ndarray) -> float:
    """Find by bisection the bias at which the scores sum to the number of toxic labels.

    One pseudo-example per class, with no term matches, is added for smoothing.
    """
    logits = np.append(logits, [0, 0])
    low = -16.0
    high = 16.0
    for _ in range(12):
        middle = (low + high) / 2
        is_too_low = logistic(middle + logits).sum() < is_toxic.sum() + 1
        low, high = (middle, high) if is_too_low else (low, middle)
    return low
