"""Test SentencePiece encoding against a reference Viterbi search, and round-trip decoding."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece

from dewline.llm.pieces import (
    DEFAULT_MODEL,
    UNKNOWN_PENALTY,
    UNKNOWN_TEXT,
    Vocabulary,
    decode,
    encode,
    round_trip,
)
from tests.llm.brute_force import best_segmentation
from tests.llm.corpora import documents, found
from tests.samples import make_df, rows_of


@pytest.fixture(scope="module")
def public():
    return Vocabulary.load()


def expected_ids(text, vocabulary):
    ids = {
        piece.replace("▁", " "): n for n, piece in enumerate(vocabulary.pieces) if piece
    }
    scores = {piece: vocabulary.scores[n] for piece, n in ids.items()}
    prefixed_text = " " * vocabulary.leading_space + text if text else ""
    for piece in best_segmentation(
        prefixed_text, scores, min(scores.values()) - UNKNOWN_PENALTY
    ):
        if piece in ids:
            yield ids[piece]
        elif vocabulary.byte_ids:
            yield from (vocabulary.byte_ids[byte] for byte in piece.encode())
        else:
            yield vocabulary.unknown_id


def test_round_trip_is_lossless(session, odd_corpus, public):
    rows = [
        *odd_corpus,
        (1, "  two  spaces "),
        (2, "<s>▁</s><unk><0x41>"),
        (3, "\U0010ffff�"),
    ]
    pairs = found(
        decode(encode(documents(session, rows), public), public), "text", "decoded"
    )
    assert len(pairs) == len(rows) and all(
        (text or "") == decoded for text, decoded in pairs
    )
    assert (
        found(round_trip(documents(session, rows), public), "text", "decoded") == pairs
    )


def test_default_vocabulary_segmentation_is_optimal(spark, public):
    texts = ["Hello world, unbelievably   so.", "Größe überall\n日本語 🙂𓀀", "a" * 300]
    encoded_df = encode(documents(spark, list(enumerate(texts))), public)
    for text, ids in found(encoded_df, "text", "token_ids"):
        best_score = sum(
            public.scores[token_id] for token_id in expected_ids(text, public)
        )
        assert sum(public.scores[token_id] for token_id in ids) == pytest.approx(
            best_score
        )
        if text == texts[0]:
            assert [public.pieces[token_id] for token_id in ids[:3]] == [
                "▁Hello",
                "▁world",
                ",",
            ]


def test_unigram_token_ids_match_sentencepiece_library(
    spark, sample_fleet, public, tmp_path
):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    model.ParseFromString(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    # Multiples of 1/8 sum exactly even in the library's float32, so both encoders see the same ties.
    for piece, score in zip(model.pieces, public.scores):
        piece.score = round(8 * score) / 8
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    texts = pq.read_table(f"{sample_fleet()}/documents.parquet")["text"].to_pylist()
    docs_df = documents(
        spark, list(enumerate([*texts, "  Größe   überall\n日本語 🙂𓀀 "]))
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    for text, ids in found(
        encode(docs_df, Vocabulary.load(str(path))), "text", "token_ids"
    ):
        assert ids == processor.encode(text)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_tie_breaking_and_unknown_characters_match_reference(spark, byte_fallback):
    rng = random.Random(6)
    pieces = sorted(
        {"".join(rng.choices("ab▁é語", k=rng.randint(1, 4))) for _ in range(60)}
        - {"語"}
    )
    scores = [-rng.randint(1, 4) / 2 for _ in pieces]
    byte_ids = {byte: 1 + byte for byte in range(256)} if byte_fallback else {}
    vocabulary = Vocabulary(
        [""] * 257 + pieces, [0] * 257 + scores, 0, byte_ids, byte_fallback
    )
    rows = [
        (n, "".join(rng.choices("aabb é語▁ß", k=rng.randrange(40)))) for n in range(300)
    ]
    for text, ids in found(
        encode(documents(spark, rows), vocabulary), "text", "token_ids"
    ):
        assert ids == list(expected_ids(text, vocabulary))


def test_segments_long_and_short_words_in_same_partition(spark):
    rng = random.Random(8)
    pieces = ["a", "b", "aa", "ab", "ba", "bb", "aba", "bbab"]
    scores = [-rng.randint(1, 4) / 2 for _ in pieces]
    vocabulary = Vocabulary(["", *pieces], [0, *scores], 0, {}, leading_space=False)
    lengths = [*(rng.randrange(60) for _ in range(2000)), 5000]
    rows = [
        (n, "".join(rng.choices("ab", k=length))) for n, length in enumerate(lengths)
    ]
    encoded_df = encode(documents(spark, rows).coalesce(1), vocabulary)
    for text, ids in found(encoded_df, "text", "token_ids"):
        assert ids == list(expected_ids(text, vocabulary))


def test_decode_handles_null_special_and_invalid_ids(spark, public):
    hello_id = public.pieces.index("▁Hello")
    lead_byte_id = public.byte_ids[0xC3]
    cases = [
        None,
        [],
        [1, hello_id, hello_id, 2],
        [hello_id, None, -1, 10**12],
        [lead_byte_id],
    ]
    decoded_df = decode(
        make_df(spark, "token_ids array<long>", [(ids,) for ids in cases]), public
    )
    expected = ["", "", "Hello Hello", "Hello" + 3 * UNKNOWN_TEXT, "�"]
    assert [text for (text,) in rows_of(decoded_df, "decoded")] == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_empty_corpus_has_no_tokens(spark, public, rows):
    decoded_df = decode(encode(documents(spark, rows), public), public)
    assert found(decoded_df, "token_ids", "decoded") == [([], "")] * len(rows)
