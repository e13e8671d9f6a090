"""Test substring deduplication against a reference that indexes every word n-gram."""

from __future__ import annotations

import re
from hashlib import sha256
from random import Random

import pytest

from chargelens.llm import jobs, jobs_sql, substrings
from tests.builders import read_rows
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    document,
    create_df,
    build_edge_case_documents,
    generate_words,
    with_conflicting_columns,
    words,
)


def compute_deduplicated_words(rows, width):
    def extract_ngrams(row):
        doc_words = words(row["text"]) if row["doc_id"] is not None else []
        return [
            tuple(doc_words[start : start + width])
            for start in range(len(doc_words) - width + 1)
        ]

    min_doc_ids = {}
    for row in rows:
        for ngram in extract_ngrams(row):
            min_doc_ids[ngram] = min(
                min_doc_ids.get(ngram, row["doc_id"]), row["doc_id"]
            )
    for row in rows:
        repeat_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(row))
            if min_doc_ids[ngram] < row["doc_id"]
        ]
        removed_positions = {
            position
            for start in repeat_starts
            for position in range(start, start + width)
        }
        yield [
            word
            for position, word in enumerate(words(row["text"]))
            if position not in removed_positions
        ]


def assert_matches_reference(spark, rows, width, minimiser_words):
    input_df = with_conflicting_columns(create_df(spark, rows))
    deduplicated_df = substrings.remove_repeated_passages(
        input_df, width, minimiser_words
    )
    assert_same_rows(
        [(row.doc_id, words(row.text), row.start) for row in deduplicated_df.collect()],
        [
            (row["doc_id"], retained_words, "given")
            for row, retained_words in zip(
                rows, compute_deduplicated_words(rows, width)
            )
        ],
    )


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    expected = []
    for row, retained_words in zip(rows, compute_deduplicated_words(rows, 50)):
        n_words = len(words(row["text"]))
        digest = sha256(" ".join(retained_words).encode()).hexdigest()
        expected.append((row["doc_id"], n_words, n_words - len(retained_words), digest))
    result_df = jobs.repeated_passages(spark, sample_dir)
    assert_same_rows(result_df.collect(), expected)
    assert_matches_sql(result_df, jobs_sql.REPEATED_PASSAGES, sample_dir)


@pytest.mark.usefixtures("salted_joins")
def test_splits_skewed_buckets_without_missing_duplicates(spark, monkeypatch):
    monkeypatch.setattr(substrings, "BLOCK_ROWS", 8)
    monkeypatch.setattr(substrings, "BLOCKS_PER_HEAT", 3)
    monkeypatch.setattr(substrings, "ROWS_AT_ONCE", 20)
    rng = Random(3)
    passage = generate_words(rng, 30)
    rows = [
        document(
            doc_id,
            generate_words(rng, doc_id % 9)
            + passage[doc_id % 7 :]
            + generate_words(rng, 12),
        )
        for doc_id in rng.sample(range(-50, 50), 60)
    ]
    rows += [document(doc_id, rng.choices("ab", k=90)) for doc_id in range(100, 140)]
    rows += [document(doc_id, ["la"] * doc_id) for doc_id in (300, 200, 400)]
    assert_matches_reference(spark, rows, width=12, minimiser_words=3)


def test_edge_case_rows_match_reference(spark):
    assert_matches_reference(
        spark,
        [
            *build_edge_case_documents(),
            document(9999, build_edge_case_documents()[4]["text"]),
        ],
        50,
        12,
    )


def test_preserves_whitespace_in_retained_text(spark):
    rows = map(document, range(4), ["a b c", " x\n\ny a  b\nc z\tw\n", " a b ", None])
    deduplicated_df = substrings.remove_repeated_passages(
        create_df(spark, list(rows)), window_words=3
    )
    assert deduplicated_df.orderBy("doc_id").select("text", "removed").collect() == [
        ("a b c", []),
        ("x\n\ny z\tw\n", [(2, 5)]),
        (" a b ", []),
        (None, []),
    ]


@pytest.mark.usefixtures("salted_joins")
def test_packing_and_passage_removal_reuse_one_text_shuffle(spark, sample_dir, capsys):
    result_df = jobs.repeated_passages(spark, sample_dir)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text", final_plan)) == 1


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeated_passages(create_df(spark, [])).collect() == []
