"""Encode texts as SentencePiece token ids and decode them back to text.

The SentencePiece library is used only to load the model and normalise text. Segmentation is done
by :mod:`~tripflow.llm.viterbi` and matches the library's ids for unigram and BPE models without
user-defined symbols. Tokenization requires no shuffle.
"""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tripflow.llm import arrays, tasks
from tripflow.llm.pieces import NO_PIECE
from tripflow.llm.viterbi import Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"


def encode(
    docs: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``token_ids`` and ``n_tokens``.

    The model is a file on the driver, by default :data:`DEFAULT_MODEL` in the directory
    ``TOKENIZER_DIR``. With ``verify`` the ids are decoded again, and ``round_trip`` indicates
    whether the result equals the text. It is false if the model normalises or lacks a character,
    or if the text contains U+2581, which SentencePiece treats as a space.

    Rows are encoded independently, without BOS or EOS tokens, and strings such as ``</s>`` are
    treated as plain text. A null or empty text has no tokens. Other columns pass through, unless
    their names collide with a result column.
    """
    model = _read_model(model_path)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids = _get_codec(model).encode(texts)
        fields = {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
        }
        if verify:
            fields["round_trip"] = pc.equal(
                _get_codec(model).decode(ids), texts.fill_null("")
            )
        return arrays.to_struct_array(**fields)

    schema = "token_ids array<int>, n_tokens bigint" + ", round_trip boolean" * verify
    encoded = tasks.apply_batched_udf(docs.sparkSession, tokenize_batch, "text", schema)
    return tasks.with_struct_fields(tasks.repartition_if_small(docs), encoded)


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing one.

    A null list decodes to an empty string. Control ids are skipped, null and out-of-range ids
    decode as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    model = _read_model(model_path)
    text = tasks.apply_batched_udf(
        df.sparkSession,
        lambda ids: _get_codec(model).decode(ids),
        "token_ids",
        "string",
        1024**2,
    )
    return df.withColumn("text", text)


def _read_model(path: str | None) -> bytes:
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> "Codec":
    """Return a cached codec, so each worker process builds the lookup tables only once."""
    return Codec(model)


class Codec:
    """Encodes and decodes Arrow arrays with a serialised SentencePiece model."""

    def __init__(self, model: bytes):
        processor = self._reader = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._unknown = processor.unk_id()
        ids, byte_ids, surfaces = {}, {}, []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif piece_id == self._unknown or processor.is_control(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
                if not processor.is_unused(piece_id):
                    ids[piece] = piece_id
        scores = [processor.get_score(piece_id) for piece_id in range(len(processor))]
        self._segmenter = Segmenter(
            ids, scores, self._unknown, merges=not _is_unigram(processor)
        )
        self._byte_ids = np.array(
            [byte_ids[byte] for byte in sorted(byte_ids)], np.int32
        )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        # Flag the pieces whose leading space may be the dummy prefix added by normalisation.
        self._opens_with_space = np.zeros(len(processor), bool)
        if processor.normalize("a").startswith(_SPACE_MARK):
            self._opens_with_space[list(ids.values())] = [
                piece[0] == _SPACE_MARK for piece in ids
            ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        normalised = [self._reader.normalize(text) for text in arrays.to_strings(texts)]
        code_points = arrays.to_code_points("".join(normalised))
        offsets = arrays.lengths_to_offsets(list(map(len, normalised)))
        pieces = self._segmenter.segment(code_points, offsets)
        end_positions = np.flatnonzero(pieces != NO_PIECE)
        ids = pieces[end_positions]
        offsets = np.searchsorted(end_positions, offsets)

        is_unknown = ids == self._unknown
        counts = np.ones(len(ids), np.int64)
        if len(self._byte_ids):
            unknown_chars = code_points[end_positions[is_unknown]]
            counts[is_unknown] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], unknown_chars, "right"
            )
            ids = np.repeat(ids, counts)
            utf8 = unknown_chars.tobytes().decode("utf-32-le").encode()
            ids[ids == self._unknown] = self._byte_ids[np.frombuffer(utf8, np.uint8)]
        else:
            # Collapse consecutive unknown characters within a text into one unknown piece.
            counts[is_unknown & ~arrays.run_start_mask(ids)] = 0
            counts[offsets[offsets < len(ids)]] = 1
            ids = np.repeat(ids, counts)
        return arrays.to_list_array(ids, arrays.lengths_to_offsets(counts)[offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, bounds = arrays.to_byte_buffer(self._surfaces.take(ids))
        offsets = bounds[
            arrays.lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
        ]
        first_nonempty = np.searchsorted(bounds, offsets[:-1], "right") - 1
        has_prefix = np.append(self._opens_with_space[ids], False)[
            first_nonempty
        ].tolist()
        texts = arrays.to_strings(arrays.to_binary_array(data, offsets))
        return pa.array(
            [text[start:] for text, start in zip(texts, has_prefix)], pa.string()
        )


def _is_unigram(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the library doesn't expose the model type."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return False
    return True
