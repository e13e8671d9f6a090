"""Toxicity scoring for text, with deobfuscation to counter filter evasion.

Texts are normalised by ``deobfuscation`` and scored by a noisy-OR model: any single feature (a word
or word prefix, stored as ``cue``) can make a text toxic, each with its own learned rate. An insult
therefore has the same weight regardless of text length. There is no built-in word list; features
are learned from labels only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.llm.batches import (
    map_in_arrow_chunked,
    map_chunks,
    map_texts,
    split_words,
)
from chargelens.llm.deobfuscation import Deobfuscator, count_ngrams
from chargelens.llm.skew import broadcast_if_small
from chargelens.sources.scratch import materialize_with_metrics

STEM_LENGTHS = range(3, 9)

# Feature selection thresholds: minimum toxic-to-clean frequency ratio and toxic text count.
MIN_LIFT = 5
MIN_TOXIC_TEXTS = 2

# L1 and L2 penalties on the rates, in units of one clean text containing the feature.
SPARSITY, SHRINKAGE = 0.1, 0.03
ITERATIONS = 500


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model where ``P(clean) = exp(-(base_rate + sum of matched feature rates))``."""

    restorer: Deobfuscator
    cues: pa.Array
    rates: np.ndarray
    base_rate: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Repeated words count once per text."""
        rows, codes, vocabulary = _tokenize(_deobfuscate_texts(texts, self.restorer))
        word_rates = np.append(self.rates, 0)[
            _feature_indices_per_word(vocabulary, self.cues)
        ].sum(axis=1)
        rows, codes = _distinct(rows, codes, word_rates[codes] > 0)
        return -np.expm1(
            -self.base_rate - np.bincount(rows, word_rates[codes], len(texts))
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 20_000,
) -> ToxicityModel:
    """Fit the character n-gram model on all texts and the classifier on labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); null and conflicting labels are ignored. The
    classifier trains on a random sample of at most ``max_examples`` documents, deduplicated by
    text and label, and uses at most ``max_features`` features. Without toxic examples every score
    is low.
    """
    deobfuscator = Deobfuscator(count_ngrams(documents))
    deobfuscated = map_texts(
        _build_training_examples(documents, labels, max_examples),
        "text",
        lambda texts: [_deobfuscate_texts(texts, deobfuscator)],
        "text string",
    )
    examples, metrics = materialize_with_metrics(
        deobfuscated, "examples", toxic=F.count_if("toxic")
    )
    n_toxic = metrics["toxic"]
    n_clean = metrics["rows"] - metrics["toxic"]

    candidates = (
        _select_candidate_features(examples, n_toxic, n_clean)
        .limit(max_features)
        .toArrow()
    )
    features = candidates["cue"].combine_chunks()
    toxic_features = map_texts(
        examples.filter("toxic").select("text"),
        "text",
        lambda texts: [_feature_indices_per_text(texts, features)],
        "cues array<int>",
        keep_input=False,
    )
    exposure = np.append(candidates["clean"].to_numpy(), n_clean)
    rates = _fit_rates(toxic_features.toArrow()["cues"].combine_chunks(), exposure)
    return ToxicityModel(deobfuscator, features, rates[:-1], float(rates[-1]))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed on each document's full deobfuscated text.

    Returns one row per input row, scored on its text alone. Null and empty texts get the baseline
    score. Other columns pass through, except that an existing ``score`` is replaced.
    """
    return map_texts(
        documents, "text", lambda texts: [model.probabilities(texts)], "score double"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""

    def filter_batch(batch: pa.RecordBatch, texts: pa.Array) -> list[pa.Array]:
        return batch.filter(model.probabilities(texts) < threshold).columns

    return map_chunks(documents, "text", filter_batch, documents.schema)


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sample = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("toxic"))
        .filter(F.col("toxic").isin(0, 1))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast_if_small(sample, max_examples), "doc_id")
        .select("text", (F.col("toxic") == 1).alias("toxic"))
        .distinct()
    )


def _select_candidate_features(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> DataFrame:
    """Return candidate features with their toxic and clean counts, most predictive first."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, codes, vocabulary = _tokenize(batch["text"])
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            _, clean_words = _distinct(rows, codes, ~is_toxic)
            for features in _extract_features(vocabulary):
                encoded = features.dictionary_encode(null_encoding="encode")
                word_to_feature = encoded.indices.to_numpy()
                n_features = len(encoded.dictionary)
                _, toxic_features = _distinct(rows, word_to_feature[codes], is_toxic)
                counts = {
                    "toxic": np.bincount(toxic_features, minlength=n_features),
                    "clean": np.bincount(
                        word_to_feature[clean_words], minlength=n_features
                    ),
                }
                yield pa.record_batch({"cue": encoded.dictionary, **counts}).drop_null()

    lift = F.col("toxic") / max(n_toxic, 1) / ((F.col("clean") + 0.1) / max(n_clean, 1))
    return (
        map_in_arrow_chunked(
            examples, "text", count_features, "cue string, toxic long, clean long"
        )
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= MIN_TOXIC_TEXTS) & (lift >= MIN_LIFT))
        .orderBy((F.col("toxic") * F.log(lift)).desc(), "cue")
    )


def _fit_rates(toxic_features: pa.ListArray, exposure: np.ndarray) -> np.ndarray:
    """Fit feature rates by penalised maximum likelihood. The last element is the base rate.

    Clean texts enter the likelihood only through ``exposure``, their count of each feature. The
    problem is convex; multiplicative updates move each rate towards a zero gradient.
    """
    intercept_indices = np.full(len(toxic_features), len(exposure) - 1)
    rows = np.append(
        pc.list_parent_indices(toxic_features).to_numpy(),
        np.arange(len(toxic_features)),
    )
    feature_indices = np.append(toxic_features.flatten().to_numpy(), intercept_indices)
    rates = np.full(len(exposure), 0.01)
    for _ in range(ITERATIONS):
        clean_odds = 1 / np.expm1(
            np.bincount(rows, rates[feature_indices]).clip(1e-9, 50)
        )
        toxic_gradient = np.bincount(feature_indices, clean_odds[rows], len(rates))
        rates *= (toxic_gradient / (exposure + SPARSITY + SHRINKAGE * rates)).clip(
            0.01, 100
        ) ** 0.1
    # Round because the last digits of floating-point sums depend on row order.
    return rates.round(6)


def _deobfuscate_texts(texts: pa.Array, deobfuscator: Deobfuscator) -> pa.Array:
    return pa.array(deobfuscator.restore_all(texts.to_pylist()), pa.string())


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize like ``split_words``, but also split on non-letter characters."""
    rows, codes, tokens = split_words(texts)
    parts = pc.split_pattern_regex(tokens, r"[^\pL\pM]+")
    encoded = parts.flatten().dictionary_encode()
    word_codes = pa.ListArray.from_arrays(parts.offsets, encoded.indices).take(codes)
    rows = rows[pc.list_parent_indices(word_codes).to_numpy()]
    return rows, word_codes.flatten().to_numpy(), encoded.dictionary


def _extract_features(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems of each length; null where a word is too short."""
    lengths = pc.utf8_length(vocabulary)
    yield pc.if_else(pc.greater(lengths, 0), vocabulary, None)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "-", ""
        )
        yield pc.if_else(pc.greater_equal(lengths, length), stems, None)


def _feature_indices_per_word(vocabulary: pa.Array, features: pa.Array) -> np.ndarray:
    """Return one row per word with the index of each of its features in ``features``, or -1."""
    return np.column_stack(
        [
            pc.index_in(terms, features).fill_null(-1)
            for terms in _extract_features(vocabulary)
        ]
    )


def _feature_indices_per_text(texts: pa.Array, features: pa.Array) -> pa.ListArray:
    """Return each text's indices into ``features``, once per distinct word with that feature."""
    rows, codes, vocabulary = _tokenize(texts)
    rows, codes = _distinct(rows, codes, np.ones(len(rows), bool))
    feature_indices = _feature_indices_per_word(vocabulary, features)[codes]
    word_idx, column_idx = np.nonzero(feature_indices >= 0)
    offsets = np.searchsorted(rows[word_idx], np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, feature_indices[word_idx, column_idx])


def _distinct(
    rows: np.ndarray, codes: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted, deduplicated (row, code) pairs selected by ``mask``."""
    pairs = np.sort(rows[mask] << 32 | codes[mask])
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF
