"""Test token budgets against hand-computed values and sampling against a pure Python reference."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from chargelens.llm import jobs, mixing
from chargelens.llm.mixing import MixtureConfig
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    document,
    create_df,
    build_edge_case_documents,
    with_conflicting_columns,
    words,
)

LEAVES = [
    (["books", "en", "a"], 10),
    (["books", "en", "b"], 1000),
    (["books", None, "c"], 200),
    (["web", "en", "d"], 5000),
    (["web", "de", None], 5000),
]


@pytest.mark.parametrize(
    ("tokens", "weights", "budgets"),
    [
        # Source "a" has too few tokens; its shortfall is reallocated only to its sibling.
        (400, {}, [10, 90, 100, 100, 100]),
        # The null language also has too few tokens; its shortfall goes to English books.
        (2000, {}, [10, 790, 200, 500, 500]),
        # The books domain is exhausted, so the remaining budget goes to the web domain.
        (4000, {("web", "en"): 2, ("web", "de"): 1}, [10, 1000, 200, 1860, 930]),
        (10**6, {("books", None): 0}, [10, 1000, 0, 5000, 5000]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, tokens, weights, budgets
):
    leaves_df = spark.createDataFrame(LEAVES, "path array<string>, tokens long")
    config = MixtureConfig(weights, tokens=tokens, max_epochs=1, smoothing=0)
    budget_by_path = {
        tuple(row.path): row.budget
        for row in mixing.allocate_token_budgets(leaves_df, config).collect()
    }
    assert [budget_by_path[tuple(path)] for path, _ in LEAVES] == budgets


@pytest.mark.usefixtures("either_join")
def test_samples_prefix_of_seeded_epoch_order_per_leaf(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_BITS", 3)
    rng = Random(1)
    rows = [
        document(
            doc_id, ["w"] * rng.randint(1, 19), source="big" if doc_id % 10 else "small"
        )
        for doc_id in range(500)
    ]
    config = MixtureConfig(
        {("web", "en", "big"): 3, ("web", "en", "small"): 2}, tokens=3000, seed=7
    )
    input_df = create_df(spark, rows)
    epochs_df = input_df.withColumn("epoch", F.explode(F.lit([0, 1, 2, 3])))
    ordered_df = epochs_df.orderBy(
        "epoch", F.xxhash64(F.xxhash64("doc_id", "text"), "epoch", F.lit(7))
    )

    remaining_tokens = {"big": 1800, "small": 1200}
    expected = []
    for row in ordered_df.collect():
        if remaining_tokens[row.source] > 0:
            remaining_tokens[row.source] -= len(words(row.text))
            expected.append((row.doc_id, row.epoch))
    assert max(epoch for _, epoch in expected) == 2
    assert_same_rows(
        mixing.sample_mixture(input_df, config).select("doc_id", "epoch").collect(),
        expected,
    )


def test_sample_corpus_mixture_matches_domain_weights(spark, sample_dir):
    mixture_df = jobs.training_mixture(spark, sample_dir)
    tokens_by_domain = Counter(
        dict(mixture_df.groupBy("domain").sum("n_tokens").collect())
    )
    for domain, count in tokens_by_domain.items():
        assert count / tokens_by_domain.total() == pytest.approx(
            jobs.RECIPE.weights[domain,], abs=0.03
        )


def test_proportional_weights_sample_each_nonblank_edge_case_row_once(spark):
    sampled_df = mixing.sample_mixture(
        with_conflicting_columns(create_df(spark, build_edge_case_documents())),
        MixtureConfig(smoothing=1),
    )
    nonblank_rows = [row for row in build_edge_case_documents() if words(row["text"])]
    assert_same_rows(
        sampled_df.select("doc_id", "text", "domain", "epoch", "path").collect(),
        [(row["doc_id"], row["text"], "web", 0, "given") for row in nonblank_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert mixing.sample_mixture(create_df(spark, []), jobs.RECIPE).collect() == []
