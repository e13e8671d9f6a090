"""Exact substring deduplication across documents using super-k-mer partitioning.

The method comes from k-mer counting (Li et al., 2013), with words in place of bases. A window's
*minimiser* is the smallest hash among its word n-grams, so identical windows have the same
minimiser. Consecutive windows usually share a minimiser and are shuffled to its bucket as a single
string, a *super-k-mer*. Each bucket is then unpacked and sorted to find exact duplicate windows.

Buckets are counted before any text is shuffled. Single-document buckets cannot contain
cross-document duplicates and are skipped. Large buckets are split into blocks and deduplicated
locally. Their remaining windows are then compared by SHA-256 in two stages: first within groups of
blocks, then globally.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.llm.batches import (
    map_in_arrow_chunked,
    offsets,
    concat_ranges,
    run_bounds,
    split_words,
    rebatch_by_group,
)
from chargelens.llm.expressions import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    tokens_outside_spans,
    extract_matches,
    merged_spans,
    words,
)
from chargelens.llm.skew import join_array_column, row_key, salted_join
from chargelens.sources.scratch import materialize

# Buckets with more super-k-mers than this are split across tasks.
BLOCK_ROWS = 512
BLOCKS_PER_HEAT = 4096

# Batch size for unpacking super-k-mers and hashing windows.
ROWS_AT_ONCE = 2048

# An odd constant with evenly mixed bits: 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BUCKET = ("minimiser", "block")


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 50, minimiser_words: int = 12
) -> DataFrame:
    """Remove duplicate passages from ``text`` and record their spans in ``removed``.

    Spans are ``start`` and ``end`` word offsets. A word is removed if it is in a window of
    ``window_words`` words that also occurs in a document with a smaller ``doc_id``. Windows are
    compared on the original input, ignoring whitespace between words. Remaining words keep their
    trailing whitespace. ``minimiser_words`` affects only performance.

    Returns one row per input row. Null, empty and short texts are unchanged. Rows that share an id
    are not deduplicated against each other, and rows with a null id are excluded from matching.
    Other columns pass through, but an existing ``removed`` column is replaced.
    """
    if window_words < 1 or minimiser_words < 1:
        raise ValueError("window_words and minimiser_words must be positive")
    texts = documents.select("doc_id", "text")
    spans = (
        _build_super_kmers(
            texts,
            _find_shared_runs(texts.dropna(), window_words, minimiser_words),
            window_words,
        )
        .repartition(*_BUCKET)
        .sortWithinPartitions(*_BUCKET)
        .mapInArrow(
            partial(_deduplicate_buckets, width=window_words),
            "doc_id long, hash long, block long, start int, end int, digest binary",
        )
    )
    for block_group in (F.floor(F.col("block") / BLOCKS_PER_HEAT), F.lit(0)):
        spans = _mark_duplicate_windows(spans, block_group)
    duplicate_spans = (
        spans.where(F.col("digest").isNull())
        .groupBy(F.struct("doc_id", "hash").alias("row"))
        .agg(
            merged_spans(F.sort_array(F.collect_set(F.struct("start", "end")))).alias(
                "removed"
            )
        )
    )
    with_spans = join_array_column(documents, duplicate_spans, "removed")
    return with_spans.withColumn("text", _remove_spans(F.col("text"), F.col("removed")))


def _find_shared_runs(texts: DataFrame, width: int, minimiser_words: int) -> DataFrame:
    """For each ``row``, collect the window ``runs`` whose minimiser occurs in another document."""
    find_runs = partial(_find_runs, width=width, gram=min(minimiser_words, width))
    schema = (
        "row struct<doc_id: long, hash: long>, start int, windows int, minimiser long"
    )
    keyed = texts.select(row_key().alias("row"), "text")
    runs = materialize(
        map_in_arrow_chunked(keyed, "text", find_runs, schema), "minimiser-runs"
    )
    shared_buckets = (
        runs.groupBy("minimiser")
        .agg(
            F.count("*").alias("key_rows"),
            (F.min("row.doc_id") < F.max("row.doc_id")).alias("shared"),
        )
        .where("shared")
        .select(
            "minimiser",
            "key_rows",
            F.ceil(F.col("key_rows") / BLOCK_ROWS).alias("blocks"),
        )
    )
    run = F.struct(
        "start",
        "windows",
        "minimiser",
        F.pmod(F.xxhash64("row", "start"), F.col("blocks")).alias("block"),
        (F.col("blocks") > 1).alias("divided"),
    )
    return (
        salted_join(
            runs,
            materialize(shared_buckets, "buckets"),
            ["minimiser"],
            F.struct("row", "start"),
        )
        .where(F.col("blocks").isNotNull())
        .groupBy("row")
        .agg(F.collect_set(run).alias("runs"))
    )


def _build_super_kmers(texts: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """Return one row per super-k-mer, with its words joined by single spaces."""
    run_words = F.slice("words", F.col("start") + 1, F.col("windows") + width - 1)
    return (
        join_array_column(texts, runs, "runs")
        .where(F.size("runs") > 0)
        .select(row_key().alias("row"), words().alias("words"), "runs")
        .select("row.*", "words", F.inline("runs"))
        .withColumn("packed", F.concat_ws(" ", run_words))
        .drop("words")
    )


def _mark_duplicate_windows(spans: DataFrame, block_group: Column) -> DataFrame:
    """Mark a window for removal (null digest) if a smaller ``doc_id`` in its block group has it."""
    # Already marked rows pass through unchanged; partition them by document to avoid skew.
    partition_key = F.when(F.isnull("digest"), F.col("doc_id")).otherwise(block_group)
    digest_window = Window.partitionBy("digest", partition_key)
    is_first = F.col("doc_id") == F.min("doc_id").over(digest_window)
    return spans.withColumn("digest", F.when(is_first, F.col("digest")))


def _remove_spans(text: Column, spans: Column) -> Column:
    remaining_text = F.concat_ws(
        "",
        tokens_outside_spans(
            extract_matches(text, f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), spans
        ),
    )
    return F.when(F.size(spans) > 0, remaining_text).otherwise(text)


def _find_runs(
    portions: Iterable[pa.RecordBatch], width: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Split each text's windows into runs of at most ``width`` windows that share a minimiser."""
    for batch in portions:
        rows, codes, vocabulary = split_words(batch["text"])
        lengths = np.bincount(rows, minlength=len(batch))
        doc_offsets = offsets(lengths)[:-1]
        window_starts = concat_ranges(doc_offsets, np.maximum(lengths - width + 1, 0))
        if not len(window_starts):
            continue
        hashes = pd.util.hash_array(
            vocabulary.to_numpy(zero_copy_only=False), categorize=False
        )
        minimisers = _minimisers(hashes[codes], width, gram)[window_starts]
        rows = rows[window_starts]
        # Cap the run length, since periodic text can keep the same minimiser indefinitely.
        run_lengths = np.diff(run_bounds(rows, minimisers))
        bounds = run_bounds(
            rows,
            minimisers,
            concat_ranges(np.zeros_like(run_lengths), run_lengths) // width,
        )
        run_starts = bounds[:-1]
        yield pa.record_batch(
            {
                "row": batch["row"].take(rows[run_starts]),
                "start": (
                    window_starts[run_starts] - doc_offsets[rows[run_starts]]
                ).astype(np.int32),
                "windows": np.diff(bounds).astype(np.int32),
                "minimiser": minimisers[run_starts].view(np.int64),
            }
        )


def _minimisers(hashes: np.ndarray, width: int, gram: int) -> np.ndarray:
    """Return the minimum hash of ``gram`` consecutive words in each window of word hashes."""
    min_hashes = np.zeros(len(hashes) - gram + 1, np.uint64)
    for offset in range(gram):
        min_hashes += hashes[offset : offset + len(min_hashes)]
        min_hashes *= _MULTIPLIER
    n_covered, n_grams = 1, width - gram + 1
    while n_covered < n_grams:
        step = min(n_covered, n_grams - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    return min_hashes


def _deduplicate_buckets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans (null digest) and windows that still need a cross-block comparison."""
    for batch in rebatch_by_group(batches, _BUCKET, ROWS_AT_ONCE):
        super_kmers = batch["packed"].dictionary_encode()
        super_kmer_idx, codes, vocabulary = split_words(super_kmers.dictionary)
        lengths = np.bincount(super_kmer_idx)
        n_windows = lengths - width + 1
        windows = sliding_window_view(codes, width)[
            concat_ranges(offsets(lengths)[:-1], n_windows)
        ]
        window_bytes = windows.view(f"V{width * codes.itemsize}").ravel()
        _, unique_idx, inverse_idx = np.unique(
            window_bytes, return_index=True, return_inverse=True
        )

        counts = batch["windows"].to_numpy()
        row = np.repeat(np.arange(len(batch)), counts)
        start = concat_ranges(batch["start"].to_numpy(), counts)
        window_ids = inverse_idx[
            concat_ranges(offsets(n_windows)[super_kmers.indices.to_numpy()], counts)
        ]
        doc_ids = batch["doc_id"].to_numpy()[row]
        min_doc_ids = np.full(len(unique_idx), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[window_ids]

        bounds = run_bounds(row, is_duplicate)
        first, last = (
            ends[is_duplicate[bounds[:-1]]] for ends in (bounds[:-1], bounds[1:] - 1)
        )
        yield _build_span_batch(
            batch, row[first], start[first], start[last] + width, [None] * len(first)
        )

        is_pending = (
            ~is_duplicate & batch["divided"].to_numpy(zero_copy_only=False)[row]
        )
        digests = _hash_windows(windows[unique_idx[window_ids[is_pending]]], vocabulary)
        yield _build_span_batch(
            batch,
            row[is_pending],
            start[is_pending],
            start[is_pending] + width,
            digests,
        )


def _hash_windows(windows: np.ndarray, vocabulary: pa.Array) -> list[bytes]:
    digests = []
    for offset in range(0, len(windows), ROWS_AT_ONCE):
        chunk = windows[offset : offset + ROWS_AT_ONCE]
        bounds = np.arange(0, chunk.size + 1, chunk.shape[1], dtype=np.int32)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(bounds, vocabulary.take(chunk.ravel())), " "
        )
        digests += [
            hashlib.sha256(text).digest()
            for text in texts.cast(pa.binary()).to_pylist()
        ]
    return digests


def _build_span_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    digests: list,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            **{name: batch[name].take(rows) for name in ("doc_id", "hash", "block")},
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
            "digest": pa.array(digests, pa.binary()),
        }
    )
