"""Test quality metrics against a pure Python reference, and the cutoffs' statistical guarantee."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from math import comb
from random import Random

import pytest

from chargelens.llm import jobs, jobs_sql, quality
from tests.builders import evaluate, read_rows
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    document,
    create_df,
    labels,
    build_edge_case_documents,
    generate_words,
    with_conflicting_columns,
    words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def base_counts(row):
    text = row["text"] or ""
    doc_words = words(row["text"])
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 8]) for start in range(len(doc_words) - 7)
    ]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len(
        {position for start in repeat_starts for position in range(start, start + 8)}
    )
    return (
        row["doc_id"],
        len(doc_words),
        len("".join(doc_words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(doc_words) < 20 or 100 * n_repeat_words > 30 * len(doc_words),
    )


def build_document_with_symbols(doc_id, n_symbols, lang):
    tags = [f"#{tag}" for tag in range(n_symbols)]
    return document(
        doc_id, generate_words(Random(doc_id), 100 - n_symbols) + tags, lang=lang
    )


def test_sample_corpus_matches_reference_and_meets_error_bounds(spark, sample_dir):
    result_df = jobs.quality_verdicts(spark, sample_dir)
    rows = read_rows(sample_dir, "documents")
    assert_same_rows(result_df.select(BASE_COLUMNS).collect(), map(base_counts, rows))
    assert_matches_sql(
        result_df.select(BASE_COLUMNS), jobs_sql.QUALITY_COUNTS, sample_dir
    )

    kept_by_id = dict(result_df.select("doc_id", "kept").collect())
    base_passed_ids = {row[0] for row in map(base_counts, rows) if not row[-1]}
    label_rows = [
        row
        for row in read_rows(sample_dir, "labels")
        if row["doc_id"] in base_passed_ids
    ]
    confusion_matrix = Counter(
        (row["quality"], kept_by_id[row["doc_id"]]) for row in label_rows
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_applies_only_base_rules_to_unlabelled_edge_case_rows(spark):
    repeated_words = generate_words(Random(1), 9)
    filler_words = generate_words(Random(2), 42)
    texts = [
        "x " * 8,
        "x " * 9,
        "a\n\n \na\n \na\r\nb <*>",
        repeated_words + filler_words + repeated_words,
        repeated_words + filler_words[1:] + repeated_words,
    ]
    rows = [*build_edge_case_documents(), *map(document, range(5), texts)]
    actual = quality.evaluate_quality(
        with_conflicting_columns(create_df(spark, rows)), labels(spark, "quality", [])
    ).collect()
    assert_same_rows(
        [[row[name] for name in BASE_COLUMNS] for row in actual], map(base_counts, rows)
    )
    assert all(row.cutoff is None and row.kept != row.base_failed for row in actual)


@pytest.mark.usefixtures("either_join")
def test_stratum_cutoff_requires_statistical_support_from_labels(spark):
    # Each tuple is (language, symbols per 100 words, label, document count). In "mixed", the
    # most accurate cutoff would reject 10% of the good documents.
    group_specs = [
        ("plain", 1, 1, 100),
        ("plain", 30, 0, 10),
        (None, 30, 1, 100),
        (None, 70, 0, 10),
        ("mixed", 1, 1, 90),
        ("mixed", 30, 1, 10),
        ("mixed", 30, 0, 40),
        ("scarce", 1, 1, 10),
        ("scarce", 70, 0, 10),
    ]
    doc_specs = [spec[:3] for spec in group_specs for _ in range(spec[3])]
    rows = [
        build_document_with_symbols(doc_id, n_symbols, lang)
        for doc_id, (lang, n_symbols, _) in enumerate(doc_specs)
    ]
    label_rows = [(doc_id, label) for doc_id, (_, _, label) in enumerate(doc_specs)]
    label_rows = [*label_rows * 9, (0, None), (1, 0)]
    actual = quality.evaluate_quality(
        create_df(spark, rows), labels(spark, "quality", label_rows)
    ).collect()
    assert Counter(row.stratum[0] for row in actual if not row.kept) == {
        "plain": 10,
        None: 10,
    }


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 100), (100, 100), (130, 3000), (170, 3000)]
    probability = Fraction(1, 20)
    expected = [
        float(
            sum(
                comb(n, i) * probability**i * (1 - probability) ** (n - i)
                for i in range(k + 1)
            )
        )
        for k, n in cases
    ]
    large_case = (50_000_000, 1_000_000_000)
    actual = evaluate(
        spark, lambda k, n: quality.binomial_cdf(k, n, 0.05), *zip(*cases, large_case)
    )
    assert actual[:-1] == pytest.approx(expected, rel=1e-10)
    assert actual[-1] == pytest.approx(0.5, abs=1e-3)


def test_empty_input_returns_no_rows(spark):
    assert (
        quality.evaluate_quality(
            create_df(spark, []), labels(spark, "quality", [(1, 1)])
        ).collect()
        == []
    )
