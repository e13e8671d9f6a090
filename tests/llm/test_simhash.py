"""Test SimHash grouping against pure Python hashing and brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from chargelens.llm import jobs, simhash
from tests.builders import read_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    document,
    create_df,
    build_edge_case_documents,
    generate_words,
    find_connected_components,
    with_conflicting_columns,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_expected_components(fingerprints, max_distance=4):
    nodes = [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(nodes, 2)
        if (x ^ y).bit_count() <= max_distance
    ]
    return find_connected_components([doc_id for doc_id, _ in nodes], edges)


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    fingerprints = [(row["doc_id"], fingerprint(row["text"])) for row in rows]
    components = compute_expected_components(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id]) for doc_id, value in fingerprints
    ]
    assert_same_rows(jobs.simhash_groups(spark, sample_dir).collect(), expected)


def test_edge_case_rows_match_reference(spark):
    rows = [
        *build_edge_case_documents(),
        *map(document, range(4), ["One", "one ", "a b c d e", "É é"]),
    ]
    fingerprints = [(row["doc_id"], fingerprint(row["text"])) for row in rows]
    components = compute_expected_components(fingerprints)
    actual = simhash.near_duplicate_groups(
        with_conflicting_columns(create_df(spark, rows))
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        [(doc_id, value, components.get(doc_id)) for doc_id, value in fingerprints],
    )


@pytest.mark.parametrize(
    ("distance", "anchor_limit"), [(4, 10**6), (4, 0), (7, 0), (0, 0)]
)
def test_finds_all_near_duplicates_regardless_of_bit_positions(
    spark, monkeypatch, distance, anchor_limit
):
    rng, hashes = Random(distance), []
    for _ in range(300):
        changed_bytes = rng.sample(range(8), rng.choice([distance, distance + 1]))
        hashes.append(rng.getrandbits(64))
        hashes.append(
            hashes[-1] ^ sum(1 << 8 * byte + rng.randrange(8) for byte in changed_bytes)
        )
    skewed_hashes = [
        hashes[0] & ~0xFFFFFFFF00 | rng.getrandbits(32) << 8 for _ in range(200)
    ]
    fingerprints = list(enumerate(hashes + skewed_hashes))
    signed_hashes = np.array(hashes + skewed_hashes, np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(fingerprints)), "fingerprint": signed_hashes})
    )
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: fingerprints_df)
    monkeypatch.setattr(simhash, "TWO_BYTE_ANCHOR_LIMIT", anchor_limit)
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 90)
    monkeypatch.setattr(simhash, "POSTINGS_AT_ONCE", 500)
    actual = simhash.near_duplicate_groups(
        fingerprints_df, max_distance=distance
    ).collect()
    assert {
        row.doc_id: row.component_id for row in actual
    } == compute_expected_components(fingerprints, distance)


@pytest.mark.usefixtures("either_join")
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    base_words = generate_words(Random(2), 3000)
    near_duplicates = [
        document(doc_id, base_words + ["end"] * (doc_id % 3)) for doc_id in range(30)
    ]
    input_df = with_conflicting_columns(
        create_df(spark, near_duplicates + build_edge_case_documents())
    )
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected_ids = [0, 9000, 9003, 9004, 9005, None, None]
    assert_same_rows(
        deduplicated_df.select("doc_id", "count").collect(),
        [(doc_id, "given") for doc_id in expected_ids],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(create_df(spark, [])).collect() == []
