"""SentencePiece tokenization using unigram Viterbi search, and the matching decoder.

Only the pieces and their scores are read from the model file. Text is not normalized, so the
encode/decode round trip is lossless when the vocabulary has byte fallback.
"""

import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.documents import (
    make_chunked_udf,
    text,
    unwrap_documents,
    wrap_documents,
)
from dewline.llm.kernels.arrays import from_binary, from_lists, to_binary, to_lists
from dewline.llm.kernels.double_array import build_trie
from dewline.llm.kernels.viterbi import Unigram, segment
from dewline.llm.staging import get_block_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece conventions: the whitespace marker, the decoded text of the unknown piece, and
# the penalty subtracted from the lowest piece score to score an unknown character.
SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """SentencePiece pieces and their log scores, indexed by piece id."""

    pieces: Sequence[str]
    """Piece strings; empty for ids that never match text, such as control symbols and bytes."""
    scores: Sequence[float]
    unknown_id: int
    byte_ids: Mapping[int, int]
    """Maps each byte value to its piece id; empty if the vocabulary has no byte fallback."""
    leading_space: bool = True
    """Whether a space is prepended to the text before encoding."""

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

        BPE models store merge ranks instead of unigram log probabilities. Their pieces are
        ordered by frequency, so probabilities are estimated using Zipf's law.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(model.get_piece_size()))
        pieces, scores, is_byte = (
            model.id_to_piece(ids),
            model.get_score(ids),
            model.is_byte(ids),
        )
        special_masks = (
            is_byte,
            model.is_control(ids),
            model.is_unknown(ids),
            model.is_unused(ids),
        )
        normal_mask = ~np.any(special_masks, axis=0)
        if all(score.is_integer() for score in scores):
            weights = 1 / np.maximum(np.cumsum(normal_mask), 1)
            scores = np.log(weights / weights[normal_mask].sum()).tolist()
        return cls(
            pieces=[
                piece if is_normal else ""
                for piece, is_normal in zip(pieces, normal_mask)
            ],
            scores=scores,
            unknown_id=model.unk_id(),
            byte_ids={
                int(pieces[piece_id][1:-1], 16): piece_id
                for piece_id in ids
                if is_byte[piece_id]
            },
            leading_space=model.normalize("a").startswith(SPACE_MARKER),
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the segmentation of ``text`` with the highest total score.

    Ties are broken in favor of the longer final piece. An out-of-vocabulary character falls back
    to its UTF-8 bytes, or to the unknown id if there is no byte fallback. A literal space marker
    in the text is handled the same way, to distinguish it from a space. Null and empty texts have
    no tokens. All rows and columns are preserved, but an existing ``token_ids`` is overwritten.
    """
    encode_udf = make_chunked_udf(
        _make_encoder(vocabulary), "array<int>", get_block_bytes(docs.sparkSession)
    )
    return docs.withColumn("token_ids", encode_udf(text()))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column.

    Space markers become spaces; control symbols and the leading space added by the encoder are
    dropped. Null and out-of-range ids decode to the unknown piece, invalid UTF-8 to U+FFFD, and a
    null array to an empty string. All rows and columns are preserved, but an existing ``decoded``
    is overwritten.
    """
    decode_udf = make_chunked_udf(
        _make_decoder(vocabulary), "binary", get_block_bytes(df.sparkSession)
    )
    return df.withColumn(
        "decoded", _decode_utf8(decode_udf(F.col("token_ids").try_cast("array<int>")))
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in a single UDF, using one Python worker per task."""
    encoder = _make_encoder(vocabulary)
    decoder = _make_decoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "spelled"])

    block_bytes = get_block_bytes(docs.sparkSession)
    round_trip_udf = make_chunked_udf(
        encode_and_decode, "ids array<int>, spelled binary", block_bytes
    )
    round_trip_df = wrap_documents(docs).select(
        "row", round_trip_udf("text").alias("both")
    )
    output_columns = {
        "token_ids": F.col("both.ids"),
        "decoded": _decode_utf8(F.col("both.spelled")),
    }
    return unwrap_documents(round_trip_df.withColumns(output_columns), *output_columns)


def _make_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    model = _build_unigram_model(vocabulary)
    prefix = b" " * vocabulary.leading_space

    def encode_batch(texts: pa.Array) -> pa.Array:
        raw = texts.cast(pa.binary())
        prefixed = pc.if_else(
            pc.equal(raw, b""), raw, pc.binary_join_element_wise(prefix, raw, b"")
        )
        return to_lists(*segment(model, *from_binary(prefixed)))

    return encode_batch


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    piece_bytes = _get_piece_bytes(vocabulary)
    unknown_id = vocabulary.unknown_id
    piece_bytes[unknown_id] = UNKNOWN_TEXT.encode()
    for byte, piece_id in vocabulary.byte_ids.items():
        piece_bytes[piece_id] = bytes([byte])
    lookup = pa.array(piece_bytes)
    prefix = " " * vocabulary.leading_space

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        ids, offsets = from_lists(token_ids, missing=unknown_id)
        ids = np.where((ids >= 0) & (ids < len(lookup)), ids, unknown_id)
        data, piece_offsets = from_binary(lookup.take(ids))
        decoded = to_binary(data, piece_offsets[offsets])
        unprefixed = pc.binary_replace_slice(decoded, 0, len(prefix), "")
        return pc.if_else(pc.starts_with(decoded, prefix), unprefixed, decoded)

    return decode_batch


def _decode_utf8(binary_col: Column) -> Column:
    return F.make_valid_utf8(binary_col.cast("string"))


def _get_piece_bytes(vocabulary: Vocabulary) -> list[bytes]:
    return [piece.replace(SPACE_MARKER, " ").encode() for piece in vocabulary.pieces]


def _build_unigram_model(vocabulary: Vocabulary) -> Unigram:
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(_get_piece_bytes(vocabulary))
        if piece
    }
    min_score = min(
        (vocabulary.scores[piece_id] for piece_id in piece_to_id.values()), default=0.0
    )

    continuation_bytes = slice(0x80, 0xC0)
    joinable = np.zeros((256, 256), bool)
    joinable[:, continuation_bytes] = True
    for pair in {pair for piece in piece_to_id for pair in zip(piece, piece[1:])}:
        joinable[pair] = True
    byte_ids = np.full(256, vocabulary.unknown_id)
    byte_ids[continuation_bytes] = -1
    byte_ids[list(vocabulary.byte_ids)] = list(vocabulary.byte_ids.values())
    scores = np.append(vocabulary.scores, min_score - UNKNOWN_PENALTY)
    return Unigram(build_trie(piece_to_id), scores, byte_ids, joinable.ravel())
