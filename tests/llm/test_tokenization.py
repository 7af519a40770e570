"""Test the Viterbi encoder against the SentencePiece library and a brute-force reference."""

import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import prose, table
from tests.support import assert_same_rows
from tripflow.llm import queries, tokenization
from tripflow.llm.arrays import to_code_points
from tripflow.llm.pieces import MergeRules
from tripflow.llm.tables import read_table
from tripflow.llm.viterbi import Segmenter


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], tokenization.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def codec(model):
    return tokenization.Codec(model)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text() | st.text(" aeht=-*.\n▁é", max_size=60), min_size=1, max_size=8)
)
def test_arbitrary_text_matches_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_concatenated_pieces_and_repeated_characters_match_sentencepiece(
    codec, library
):
    rng = random.Random(0)
    pieces = [library.id_to_piece(token_id) for token_id in range(len(library))]
    texts = pieces + [
        "".join(rng.choices(pieces, k=4)).replace("▁", "") for _ in range(5000)
    ]
    texts += [char * count for char in " a=-_*" for count in (*range(70), 1000)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_long_words_match_sentencepiece_with_few_merge_checks(
    codec, library, monkeypatch
):
    rng = random.Random(0)
    calls = []
    can_follow = MergeRules.can_follow
    texts = [
        "".join(rng.choices("acgt", k=n)) for n in (100_000, *range(60, 200), 1024)
    ]
    texts += [unit * 30_000 for unit in (" ", "-", "ha", "the")]
    texts.append("".join(rng.choice("aeo") * rng.randint(1, 90) for _ in range(300)))
    monkeypatch.setattr(
        MergeRules, "can_follow", lambda *args: calls.append(1) or can_follow(*args)
    )
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )
    assert len(calls) < sum(map(len, texts)) / 20


@settings(deadline=None, max_examples=30)
@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=4), st.floats(-9, -1), max_size=15
    ),
    st.text("abc", min_size=1, max_size=11),
)
def test_unigram_segmentation_maximises_likelihood(multichar_scores, word):
    scores = {"a": -3.0, "b": -4.0, "c": -5.0} | multichar_scores

    def best_score(suffix):
        candidates = (
            score + best_score(suffix[len(p) :])
            for p, score in scores.items()
            if suffix.startswith(p)
        )
        return max(candidates, default=0)

    ids = {piece: token_id for token_id, piece in enumerate(scores)}
    segmenter = Segmenter(ids, [*scores.values(), 0], unknown=len(ids), merges=False)
    path = segmenter.segment(to_code_points(word), np.array([0, len(word)]))
    pieces = [list(scores)[token_id] for token_id in path if token_id >= 0]
    assert "".join(pieces) == word
    assert sum(scores[piece] for piece in pieces) == pytest.approx(best_score(word))


def test_unigram_segmentation_maximises_likelihood_for_long_word():
    rng = random.Random(0)
    multichar_pieces = {"".join(rng.choices("abc", k=2 + n % 5)) for n in range(150)}
    scores = {
        piece: -9 * rng.random() for piece in sorted(multichar_pieces | set("abc"))
    }
    word = "".join(rng.choices("abc", k=70_000)) + "ab" * 3000 + "c" * 1001
    best = [0.0]
    for end in range(1, len(word) + 1):
        starts = range(max(0, end - 6), end)
        best.append(
            max(best[start] + scores.get(word[start:end], -np.inf) for start in starts)
        )

    vocab = list(scores)
    ids = {piece: token_id for token_id, piece in enumerate(vocab)}
    segmenter = Segmenter(ids, [*scores.values(), 0], unknown=len(ids), merges=False)
    path = segmenter.segment(to_code_points(word), np.array([0, len(word)]))
    pieces = [vocab[token_id] for token_id in path if token_id >= 0]
    assert "".join(pieces) == word
    assert sum(scores[piece] for piece in pieces) == pytest.approx(best[-1], abs=1e-6)


def test_unigram_model_without_byte_fallback_matches_sentencepiece():
    def encode_field(field_number, content):
        return bytes([field_number << 3 | 2, len(content)]) + content

    # Build the model protobuf by hand: pieces with their scores and types, and no normalisation.
    rng = random.Random(0)
    random_pieces = {
        rng.choice("▁ab") + "".join(rng.choices("abc", k=n % 4)) for n in range(80)
    }
    pieces = [
        ("<unk>", 2),
        *((piece, 1) for piece in sorted(random_pieces | set("▁abc"))),
    ]
    model = encode_field(3, encode_field(1, b"identity")) + b"".join(
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 21, -9 * rng.random(), 24, piece_type),
        )
        for piece, piece_type in pieces
    )
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["".join(rng.choices("aaabbbcc  é?", k=n % 40)) for n in range(500)]
    codec = tokenization.Codec(model)
    expected = library.encode(texts, num_threads=1)
    assert codec.encode(pa.array(texts)).to_pylist() == expected
    assert codec.decode(pa.array(expected)).to_pylist() == list(
        map(library.decode, expected)
    )


def test_decode_handles_null_special_and_invalid_ids(codec, library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    token_ids = pa.array(
        [None, [], [1, *hello_ids, 2], [lead_byte_id], [None], [-1], [10**6], [1]]
    )
    unknown = library.decode([library.unk_id()])
    assert codec.decode(token_ids).to_pylist() == [
        "",
        "",
        "hello",
        "�",
        *[unknown] * 3,
        "",
    ]


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, "twice"),
        (1, "twice"),
        (None, "  <s> 😀\n"),
        (2, ""),
        (3, None),
        (4, prose(60_000)),
    ]
    docs = table(spark, rows).withColumn("token_ids", lit("clash"))
    decoded = tokenization.decode(tokenization.encode(docs)).select("doc_id", "text")
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in rows])
    assert tokenization.encode(docs.limit(0)).collect() == []


def test_document_tokens_encodes_every_document(spark, library, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    ids_by_doc = {doc.doc_id: library.encode(doc.text) for doc in docs}
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()]
    assert_same_rows(queries.document_tokens(spark, sample_dir), expected)
