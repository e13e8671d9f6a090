"""Test segmentation against exhaustive search and decoding against the SentencePiece library."""

from __future__ import annotations

import os
import struct
from itertools import count
from pathlib import Path
from random import Random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from chargelens.errors import MissingInputError
from chargelens.llm import jobs, pieces
from chargelens.llm.piece_lattice import OUT_OF_ORDER_PENALTY
from chargelens.llm.piece_vocabulary import (
    DEFAULT_MODEL,
    TOKENIZER_DIR_ENV_VAR,
    load_vocabulary,
)
from tests.builders import evaluate, read_rows
from tests.llm.corpus import (
    SYLLABLES,
    document,
    create_df,
    build_edge_case_documents,
    generate_words,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    model_file = Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(str(model_file))


def enumerate_segmentations(text, processor):
    if not text:
        return [[]]
    prefixes = {
        length: [piece_id]
        for length in range(1, len(text) + 1)
        if (piece_id := processor.piece_to_id(text[:length].replace(" ", "▁")))
    }
    prefixes.setdefault(
        1, [processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()]
    )
    return [
        prefix + suffix
        for length, prefix in prefixes.items()
        for suffix in enumerate_segmentations(text[length:], processor)
    ]


@pytest.mark.parametrize("n_best", [1, 3, 12])
def test_n_best_matches_exhaustive_search(spark, vocabulary, library, n_best):
    def score_path(path):
        total = vocabulary.scores[path].sum()
        for end, piece_id in enumerate(path, start=1):
            bpe_ids = library.encode(library.decode(path[:end])) or [piece_id]
            total -= OUT_OF_ORDER_PENALTY * (
                bpe_ids[-1] != piece_id and not library.is_byte(piece_id)
            )
        return total

    texts = [
        "tokenising",
        "to be or not",
        "is is is is",
        "é  b\n𝒳 да",
        "7",
        "aaaaaaaaaa",
    ]
    encoded_df = pieces.encode(
        create_df(spark, list(map(document, range(6), texts))), vocabulary, n_best
    )
    paths = F.array_compact(F.array(*map(pieces.segmentation, range(n_best + 1))))
    for row in encoded_df.withColumn("paths", paths).collect():
        all_paths = enumerate_segmentations(" " + texts[row.doc_id], library)
        best_scores = sorted(map(score_path, all_paths), reverse=True)[:n_best]
        assert [
            row.score,
            *(alternative.score for alternative in row.alternatives),
        ] == pytest.approx(best_scores)
        assert list(map(score_path, row.paths)) == pytest.approx(best_scores)
        assert all(
            path in all_paths and row.paths.count(path) == 1 for path in row.paths
        )


def build_unigram_model(scores):
    """Manually serialize a unigram model with byte fallback to protobuf bytes."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    encoded_pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(f"<0x{n:02X}>", 0, byte_type) for n in range(256)),
    ]
    encoded_pieces += [
        encode_piece(text, score, normal_type) for text, score in scores.items()
    ]
    byte_fallback = b"\x98\x02\x01"
    return b"".join(encoded_pieces) + encode_field(2, byte_fallback)


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    rng = Random(1)
    piece_texts = [
        *"▁".join(SYLLABLES),
        *SYLLABLES,
        *(f"▁{word}" for word in generate_words(rng, 200)),
    ]
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(
        build_unigram_model({text: rng.uniform(-9, -3) for text in piece_texts})
    )
    text = " ".join(
        first + second for first, second in zip(SYLLABLES[::2], SYLLABLES[1::2])
    )
    encoded_df = pieces.encode(
        create_df(spark, [document(1, text)]), load_vocabulary(str(model_file)), 20
    )
    expected = sentencepiece.SentencePieceProcessor(
        str(model_file)
    ).nbest_encode_as_ids(text, 20)
    assert (
        list(encoded_df.select(*map(pieces.segmentation, range(20))).first())
        == expected
    )


def test_best_path_matches_bpe_encoding(spark, vocabulary, library):
    rng = Random(1)
    piece_texts = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(library))
    ]
    alphabets = [piece_texts, piece_texts[:300], "  a\n", "-=*. ", "aeln", "😀𝒳é\t\r1"]
    texts = ["".join(rng.choices(alphabet, k=200)) for alphabet in alphabets * 100]
    texts += [" ".join(piece_texts), *(" " * length + "x" for length in range(70))]
    encoded_df = pieces.encode(
        create_df(spark, list(map(document, count(), texts))), vocabulary, 1
    )
    assert encoded_df.orderBy("doc_id").toArrow()["ids"].to_pylist() == library.encode(
        texts
    )


def test_sample_corpus_matches_sentencepiece(spark, sample_dir, library):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    encoded_df = jobs.piece_segmentations(spark, sample_dir)
    paths = F.array(*map(pieces.segmentation, range(4))).alias("paths")
    rows = encoded_df.select("doc_id", "round_trip", paths).toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            row["round_trip"]
            and library.decode(row["paths"]) == [texts[row["doc_id"]]] * 4
        )
        assert row["paths"][0] == library.encode(texts[row["doc_id"]])


def test_edge_case_rows_round_trip_losslessly(spark, vocabulary):
    rows = [
        *build_edge_case_documents(),
        *map(document, range(3), ["<s> <0x41></s>", " " * 70, "ab" * 10_000]),
    ]
    input_df = with_conflicting_columns(create_df(spark, rows)).withColumn(
        "original", F.col("text")
    )
    encoded_df = pieces.encode(input_df, vocabulary)
    actual = encoded_df.withColumn(
        "decoded", pieces.decode("ids", vocabulary)
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row.round_trip
            and row.decoded == (row.original or "")
            and row.row == "given"
        )
        assert bool(row.ids) == bool(row.original)


def test_decode_handles_sentencepiece_ids_and_invalid_ids(spark, vocabulary, library):
    text = "  Grüße,\n世界 🦜"
    invalid_ids = [None, -1, 10**6, library.piece_to_id("<0xC3>")]
    id_lists = [library.encode(text, add_bos=True, add_eos=True), None, [], invalid_ids]
    decoded = evaluate(spark, lambda ids: pieces.decode(ids, vocabulary), id_lists)
    assert decoded == [text, None, "", "\ufffd" * 3]


def test_empty_input_returns_no_rows_and_missing_model_raises(
    spark, vocabulary, tmp_path
):
    assert pieces.encode(create_df(spark, []), vocabulary).collect() == []
    with pytest.raises(MissingInputError, match="absent.model"):
        load_vocabulary(str(tmp_path / "absent.model"))
