"""End-to-end pipeline tests on a synthetic corpus with known toxic and duplicate content."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import prose, table
from tripflow.llm.tables import SCHEMAS
from tripflow.storage import materialize

PASSAGE = prose(60, seed=-1)
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "row_key",
    "shard",
    "n_bytes",
    "epoch",
    "tokens",
    "fields",
)


def write_corpus(spark, corpus_dir, texts, toxic_ids=()):
    docs = [
        (n, text, None, "hot" if n % 4 else f"cool{n % 8}", len(text or ""))
        for n, text in texts
    ]
    labels = [(n, 1, int(n in toxic_ids)) for n, _ in texts]
    for name, rows in (("documents", docs), ("labels", labels)):
        table(spark, rows, SCHEMAS[name]).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input texts and each stage's output rows, keyed by stage name."""
    texts = {
        n: prose(150, n + 2, 10**6) + " vile wretch" * 2 * (n % 7 == 0)
        for n in range(140)
    }
    texts |= {141: texts[1], 142: texts[2] + " and more", 143: None, 145: ""}
    texts |= {n: f"{prose(70, n + 2, 10**6)}{n} {PASSAGE} {n}" for n in (146, 247)}
    rows = [*texts.items(), (3, texts[3])]
    corpus_dir = write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), rows, range(0, 140, 7)
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    results = {"input": texts}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        results[name] = docs.collect()
    return results


def ids(rows):
    return sorted(row.doc_id for row in rows)


def test_drops_only_toxic_and_duplicate_documents(stages):
    non_toxic_ids = [n for n in stages["input"] if n % 7]
    assert ids(stages["toxicity"]) == sorted([*non_toxic_ids, 3])
    assert ids(stages["near_duplicates"]) == [
        n for n in non_toxic_ids if n not in (141, 142)
    ]


def test_removes_only_later_occurrence_of_repeated_passage(stages):
    rows = stages["repeated_passages"]
    assert ids(rows) == ids(stages["near_duplicates"])
    [changed_row] = [row for row in rows if row.text != stages["input"][row.doc_id]]
    assert changed_row.text == stages["input"][247].replace(f" {PASSAGE} ", "")
    assert changed_row.n_chars == len(changed_row.text)


def test_downsamples_dominant_source_and_tokenizes_every_row(stages):
    mixed = stages["source_mixing"]
    encoded = stages["tokenization"]
    assert 0.4 < sum(row.source == "hot" for row in mixed) / len(mixed) < 0.6
    assert ids(encoded) == ids(mixed)
    assert all(
        row.round_trip and {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}
        for row in encoded
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
