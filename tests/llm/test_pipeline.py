"""End-to-end tests for the corpus pipeline. The insults and the secret token are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chargelens.llm import pieces
from chargelens.llm.piece_vocabulary import load_vocabulary
from chargelens.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    document,
    create_df,
    build_edge_case_documents,
    generate_words,
    with_conflicting_columns,
)


@pytest.fixture
def folder(tmp_path):
    toxicity_labels = pa.table(
        {"doc_id": range(100), "toxic": [int(n % 5 == 0) for n in range(100)]}
    )
    pq.write_table(toxicity_labels, tmp_path / "labels.parquet")
    return tmp_path


def test_each_stage_transforms_previous_stage_output(spark, folder):
    rng = Random(1)
    texts = [
        generate_words(rng, 40) + ["idiot"] * (doc_id % 5 == 0) for doc_id in range(100)
    ]
    texts += [
        [*texts[1], "1d10t"],
        texts[2],
        [*generate_words(rng, 40), "token=9f86d081884c7d659a"],
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark, [*map(document, range(103), texts), *build_edge_case_documents()]
        )
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(folder)), name)
        ids_by_stage[name] = [row.doc_id for row in docs_df.select("doc_id").collect()]

    clean_ids = {doc_id for doc_id in range(100) if doc_id % 5} | {
        102,
        9003,
        9004,
        9005,
        None,
    }
    assert set(ids_by_stage["toxicity"]) == clean_ids | {101, 9000, 9001, 9002}
    assert (
        set(ids_by_stage["simhash_near_dedup"])
        == set(ids_by_stage["secret_scan"])
        == clean_ids | {9000}
    )
    assert ids_by_stage["simhash_near_dedup"].count(9005) == 1
    assert (
        set(ids_by_stage["source_mixing"]) <= clean_ids
        and ids_by_stage["source_mixing"].count(9003) == 3
    )
    assert len(ids_by_stage["sentencepiece"]) == len(ids_by_stage["source_mixing"])
    decoded = dict(
        docs_df.select("doc_id", pieces.decode("ids", load_vocabulary())).collect()
    )
    assert decoded[102] == " ".join([*texts[102][:-1], "token=[SECRET]"])


def test_empty_corpus_returns_no_rows(spark, folder):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), folder / "documents.parquet")
    assert (
        corpus_pipeline.run(spark, str(folder)).select("doc_id", "ids").collect() == []
    )
