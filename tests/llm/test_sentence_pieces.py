import os
import random
import struct

import pytest
import sentencepiece
from pyspark.sql import functions as F

from gridloom.llm.piece_vocabulary import (
    DEFAULT_MODEL_FILE,
    FALLBACK_PENALTY,
    PieceVocabulary,
)
from gridloom.llm.sentence_pieces import apply_edits, decode_pieces, encode_pieces
from tests.helpers import assert_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_docs_df,
    random_words,
    with_clashing_columns,
)

# IDs 0-255 are byte tokens. Covers tied scores, a piece spanning two words, and "c" having no standalone piece.
PIECES = {
    "a": -2,
    "b": -2,
    " ": -3,
    "é": -4,
    "ab": -4,
    "ba": -3.5,
    " a": -2.5,
    "aba": -5.25,
    "b a": -6,
    "ca": -1,
}


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


def all_segmentations(text):
    if not text:
        return {(): 0.0}
    prefixes = [
        (piece, (256 + i,), score)
        for i, (piece, score) in enumerate(PIECES.items())
        if text.startswith(piece)
    ]
    if text[0] not in PIECES:
        fallback_ids = tuple(text[0].encode())
        prefixes.append(
            (
                text[0],
                fallback_ids,
                len(fallback_ids) * (min(PIECES.values()) - FALLBACK_PENALTY),
            )
        )
    return {
        ids + suffix_ids: score + suffix_score
        for piece, ids, score in prefixes
        for suffix_ids, suffix_score in all_segmentations(text[len(piece) :]).items()
    }


def serialize_unigram_model(bpe, scores):
    """Serialize a unigram model to protobuf field by field, using a BPE model's pieces and the given scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece_id):
        piece_type = (
            2
            if bpe.is_unknown(piece_id)
            else 3 if bpe.is_control(piece_id) else 6 if bpe.is_byte(piece_id) else 1
        )
        score = struct.pack("<f", scores[piece_id] if piece_type == 1 else 0)
        return encode_field(
            1,
            encode_field(1, bpe.id_to_piece(piece_id).encode())
            + b"\x15"
            + score
            + bytes([0x18, piece_type]),
        )

    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    dummy_prefix_keep_whitespace = encode_field(
        3, encode_field(1, b"identity") + b"\x18\x01\x20\x00"
    )
    return (
        b"".join(map(encode_piece, range(len(bpe))))
        + unigram_with_byte_fallback
        + dummy_prefix_keep_whitespace
    )


def with_whole_alternatives(encoded_df):
    alternative_ids = F.transform(
        "alternatives",
        lambda alternative: apply_edits(F.col("ids"), alternative["edits"]),
    )
    return encoded_df.withColumn("others", alternative_ids)


@pytest.mark.parametrize(
    ("n_best", "lattice_bytes"), [(1, 1000), (3, 1000), (12, 1000), (5, 6)]
)
def test_n_best_segmentations_match_brute_force(
    spark, monkeypatch, n_best, lattice_bytes
):
    monkeypatch.setattr("gridloom.llm.sentence_pieces.LATTICE_BYTES", lattice_bytes)
    surfaces = [bytes([byte]) for byte in range(256)] + [
        piece.encode() for piece in PIECES
    ]
    small_vocabulary = PieceVocabulary(
        surfaces, dict(enumerate(PIECES.values(), start=256)), range(256)
    )
    rng = random.Random(n_best)
    texts = [
        "".join(rng.choices("aaabbb  céü", k=rng.randint(1, 24))) for _ in range(300)
    ]
    for row in collect_sorted_by_id(
        with_whole_alternatives(
            encode_pieces(create_docs_df(spark, texts), small_vocabulary, n_best)
        )
    ):
        expected = all_segmentations(" " + row["text"])
        paths = [tuple(ids) for ids in (row["ids"], *row["others"])]
        scores = [
            row["score"],
            *(alternative["score"] for alternative in row["alternatives"]),
        ]
        assert (
            scores
            == sorted(expected.values(), reverse=True)[:n_best]
            == [expected[path] for path in paths]
        )
        assert len(set(paths)) == len(paths)


def test_all_segmentations_round_trip_for_edge_case_and_long_texts(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41> </s>",
        "  two  spaces ",
        "日本語のテキスト",
        "a" * 3000,
        "Some words. " * 100_000,
    ]
    encoded_df = with_whole_alternatives(
        encode_pieces(with_clashing_columns(create_docs_df(spark, texts)), vocabulary)
    )
    paths_df = encoded_df.select(
        "doc_id",
        "text",
        "round_trips",
        F.explode(F.array_prepend("others", F.col("ids"))),
    )
    round_trips = (
        decode_pieces("col", vocabulary) == F.nvl("text", F.lit(""))
    ) & F.col("round_trips")
    assert_rows(
        paths_df.select("doc_id", round_trips).distinct(),
        [(doc_id, True) for doc_id in range(len(texts))],
    )


def test_unigram_n_best_scores_match_sentencepiece(
    spark, vocabulary, library, tmp_path
):
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(serialize_unigram_model(library, vocabulary.scores))
    unigram = sentencepiece.SentencePieceProcessor(str(model_path))
    texts = [" ".join(random_words(seed, 4)) + ", größer" for seed in range(100)]
    for row in collect_sorted_by_id(
        encode_pieces(
            create_docs_df(spark, texts),
            PieceVocabulary.load(str(model_path)),
            n_best=8,
        )
    ):
        expected = [
            vocabulary.scores[ids].sum()
            for ids in unigram.nbest_encode(row["text"], nbest_size=8)
        ]
        assert [
            row["score"],
            *(alternative["score"] for alternative in row["alternatives"]),
        ] == pytest.approx(expected, abs=1e-4)


def test_token_ids_are_compatible_with_sentencepiece_model(spark, vocabulary, library):
    texts = [
        "The quick brown dog is over there.\n",
        "Größere Städte, 2024 🦊",
        None,
        "",
    ]
    ascii_row, unicode_row, *empty_rows = collect_sorted_by_id(
        encode_pieces(create_docs_df(spark, texts), vocabulary)
    )
    assert ascii_row["ids"] == library.encode(texts[0])
    assert library.decode(unicode_row["ids"]) == texts[1]
    assert [(row["ids"], row["score"], row["alternatives"]) for row in empty_rows] == [
        ([], 0, [])
    ] * 2


def test_decoding_skips_control_null_and_out_of_range_ids(spark, vocabulary):
    ids_df = create_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([1, None, -5, 10**6, 3 + ord("A"), 2],), ([3 + 0xC3],)],
    )
    assert_rows(
        ids_df.select(decode_pieces("ids", vocabulary)), [("",), ("",), ("A",), ("�",)]
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert encode_pieces(create_docs_df(spark, []), vocabulary).collect() == []
