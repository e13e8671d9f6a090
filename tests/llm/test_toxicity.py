"""Tests for deobfuscation and toxicity scoring. The texts and their insults are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product
from random import Random
from zlib import crc32

import numpy as np
import pytest

from chargelens.llm import deobfuscation, jobs, toxicity
from chargelens.llm.characters import Characters
from chargelens.sources.tables import read_table
from tests.builders import read_rows, get_sample_dir
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    document,
    create_df,
    labels,
    build_edge_case_documents,
    generate_words,
    with_conflicting_columns,
)

INSULTS = ["idiot", "stupid", "worthless", "fool"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup!d": "stupid",
    "W0RTHLE$$": "worthless",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "stuuuupiiid": "stupid",
    "fooooool": "fool",
    "5 t u u u p 1 d": "stupid",
    "id\u200biot": "idiot",
    "id*ot": "idiot",
    "id iot": "idiot",
    "wo rt hl es s": "worthless",
    "1d 10t": "idiot",
    "stu - pid": "stupid",
    "i  d  i  o  t": "idiot",
    "i. d. i. o. t": "idiot",
    "i - d - i - o - t": "idiot",
}


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = Random(1), []
    for doc_id in range(400):
        insult = [rng.choice(INSULTS)] if doc_id % 5 == 0 else []
        rows.append(
            document(doc_id, generate_words(rng, 20) + insult + generate_words(rng, 20))
        )
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    label_rows += [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
        (9000, 0),
        (9001, 0),
        (9004, 0),
        (9005, 0),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows + build_edge_case_documents())
    )
    return toxicity.fit(docs_df, labels(spark, "toxic", label_rows))


@pytest.mark.parametrize(("disguised", "plain"), OBFUSCATED_INSULTS.items())
def test_deobfuscates_insults(model, disguised, plain):
    assert model.restorer.restore(f"Kalo {disguised}, mine") == f"kalo {plain}, mine"


def test_unobfuscated_text_is_unchanged(model):
    text = "kalo-mine, 2024: ruta! $15 (vezo)\ngolhé."
    assert model.restorer.restore(text) == text


def test_preserves_spaces_between_words(model):
    text = " ".join([*generate_words(Random(4), 2000), *INSULTS])
    assert model.restorer.restore(text) == text
    assert model.restorer.restore("s t u p i d   f o o l").split() == ["stupid", "fool"]


def test_batch_deobfuscation_matches_per_text_results(model):
    texts = [
        "i d",
        "i o t",
        "",
        "1",
        "d10t",
        "fo",
        "oool",
        "\n",
        "İ 😀 1d10t",
        *OBFUSCATED_INSULTS,
    ]
    assert model.restorer.restore_all(texts) == list(map(model.restorer.restore, texts))
    assert model.restorer.restore_all([]) == []


@pytest.mark.parametrize(
    "classes", [[r"\s"], [r"\w", "[0-9]"], [r"\W", r"\w", "[ .]", r"\w"]]
)
def test_character_class_search_matches_regex(classes):
    rng = Random(3)
    for length in (1, 2, 3, 500):
        text = "".join(rng.choices("ab é1.😀\n", k=length))
        expected = [
            match.start() for match in re.finditer(f"(?={''.join(classes)})", text)
        ]
        assert Characters(text).find(*classes).tolist() == expected


@pytest.mark.parametrize("span", ["1d!0t", "k4 l0", "f00o0l", "m*.n3", "hé3é"])
def test_viterbi_matches_exhaustive_search(model, span):
    log_probs = model.restorer.log_probabilities.reshape((deobfuscation.SYMBOLS,) * 4)

    def score_path(path):
        text = "".join(candidate for candidate, _ in path)
        total = sum(cost for _, cost in path)
        for word in "".join(char if char.isalpha() else " " for char in text).split():
            symbols = [0, 0, 0, *(min(ord(letter) - 96, 27) for letter in word), 0]
            total += sum(
                float(log_probs[*symbols[start : start + 4]])
                for start in range(len(word) + 1)
            )
        return total

    best_path = max(product(*deobfuscation.build_lattice(span)), key=score_path)
    assert model.restorer.decode(span) == "".join(
        candidate for candidate, _ in best_path
    )
    assert np.exp(log_probs).sum(axis=-1) == pytest.approx(1, abs=1e-5)


def test_detects_obfuscated_insult_at_end_of_long_text(spark, model):
    clean_words = generate_words(Random(2), 20_000)
    rows = [
        document(doc_id, [*clean_words, word])
        for doc_id, word in enumerate(["kalo", *OBFUSCATED_INSULTS])
    ]
    assert [
        row.doc_id
        for row in toxicity.drop_toxic(create_df(spark, rows), model).collect()
    ] == [0]


def test_edge_case_rows_score_low_and_preserve_columns(spark, model):
    input_df = with_conflicting_columns(create_df(spark, build_edge_case_documents()))
    scores = [row.score for row in toxicity.score(input_df, model).collect()]
    assert len(scores) == len(build_edge_case_documents()) and all(
        0 <= score < 0.3 for score in scores
    )
    assert_same_rows(toxicity.drop_toxic(input_df, model).collect(), input_df.collect())


def test_deobfuscates_rare_words_from_sample_corpus(spark, sample_dir):
    ngram_counts = deobfuscation.count_ngrams(
        read_table(spark, sample_dir, "documents")
    )
    obfuscated = (
        "10$3r p47h3t1c m o r o n, c.l.o.w.n scuuuum ttrraasshh d ! s g u 5 t i n g"
    )
    restored = deobfuscation.Deobfuscator(ngram_counts).restore(obfuscated)
    assert restored == "loser pathetic moron, clown scum trash disgusting"
    assert (
        deobfuscation.Deobfuscator(ngram_counts).restore("the mo ron, id iot")
        == "the moron, idiot"
    )


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    data_dir = get_sample_dir("sf0.1")
    predictions = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    held_out_labels = [
        row
        for row in read_rows(data_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    confusion_matrix = Counter(
        (row["toxic"], predictions[row["doc_id"]].predicted) for row in held_out_labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.85
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.85
    )
    training_labels = jobs.load_training_labels(spark, data_dir).collect()
    assert not any(predictions[row.doc_id].held_out for row in training_labels)


def test_model_fitted_on_empty_input_flags_nothing(spark):
    empty_model = toxicity.fit(create_df(spark, []), labels(spark, "toxic", []))
    assert toxicity.score(create_df(spark, []), empty_model).collect() == []
    assert (
        toxicity.score(create_df(spark, [document(1, "1d10t")]), empty_model)
        .first()
        .score
        == 0
    )
