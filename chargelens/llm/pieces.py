"""N-best SentencePiece encoding of full texts, and decoding of piece ids.

Each text is split into *words* at boundaries that no piece can span, such as before a space. Its
lattice is then a chain of word lattices, and the forward pass runs once per distinct word in a
batch. The N best paths can differ from the best only in the N - 1 words with the smallest score gap
to their second-best segmentation, so the backward search is limited to those words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.llm.batches import map_texts, utf8_bytes
from chargelens.llm.piece_lattice import Lattices
from chargelens.llm.piece_vocabulary import Vocabulary

_ENCODING_SCHEMA = """
    ids array<int>,
    score double,
    alternatives array<struct<
        score: double, edits: array<struct<start: int, end: int, ids: array<int>>>
    >>,
    round_trip boolean
"""


def encode(documents: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Replace each document's ``text`` with its top ``n_best`` segmentations.

    ``ids`` is the best one, matching the model's standard encoding, and ``score`` is its
    log-probability. ``alternatives`` lists the rest in rank order, each as a score and ``edits`` to
    ``ids``; use ``segmentation`` to reconstruct one. For BPE models, their scores include a penalty
    for violating the merge order. ``round_trip`` is true if decoding ``ids`` reproduced the text
    byte for byte. Texts are not normalised, and control piece names are treated as plain text.

    Returns one row per input row. Null and empty texts have no ids or alternatives, and short texts
    may have fewer than requested. Ties are broken deterministically for a given text. Other columns
    pass through; any named like an output column are overwritten.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")
    encode_batch = partial(_encode, vocabulary=vocabulary, n_best=n_best)
    return map_texts(
        documents, "text", encode_batch, _ENCODING_SCHEMA, keep_input=False
    )


def segmentation(rank: int) -> Column:
    """Return the ids of the segmentation at ``rank`` (0 is best), or null if there is none."""
    if rank == 0:
        return F.col("ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        tail = F.slice(ids, edit["end"] + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit["start"]), edit["ids"], tail)

    return F.aggregate(
        F.reverse(F.get("alternatives", rank - 1)["edits"]), "ids", apply_edit
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. A null array decodes to null.

    Control pieces and null ids are skipped. Invalid UTF-8 bytes and out-of-vocabulary ids are
    replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            texts = _decode_to_bytes(id_lists, vocabulary).to_pylist()
            yield pa.array(
                [text and text.decode(errors="replace") for text in texts], pa.string()
            )

    return decode_batches(ids)


def _encode(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> list:
    words, text_offsets = _pretokenize(texts, vocabulary)
    lattices = Lattices(words.dictionary, vocabulary)
    word_ids = words.indices.to_numpy()
    word_paths = lattices.best_paths().take(word_ids)
    word_offsets = word_paths.offsets.to_numpy()
    flat_ids = word_paths.values.to_numpy()
    ids = pa.ListArray.from_arrays(word_offsets[text_offsets], flat_ids)

    word_scores = lattices.forward[lattices.last]
    regrets = lattices.regret[lattices.last]
    scores, alternatives = [], []
    for start, end in pairwise(text_offsets):
        score = word_scores[word_ids[start:end]].sum()
        regret_order = np.argsort(regrets[word_ids[start:end]], kind="stable")
        candidates = start + np.sort(regret_order[: n_best - 1])
        spans = list(
            zip(
                word_offsets[candidates].tolist(), word_offsets[candidates + 1].tolist()
            )
        )
        paths = islice(lattices.paths(word_ids[candidates]), 1, n_best) if spans else ()
        scores.append(score)
        alternatives.append(
            [
                (
                    score - loss,
                    _compute_edits(flat_ids, word_offsets[start], spans, pieces),
                )
                for loss, pieces in paths
            ]
        )
    return [
        ids,
        scores,
        alternatives,
        pc.equal(_decode_to_bytes(ids, vocabulary), texts.cast(pa.binary())),
    ]


def _pretokenize(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into a dictionary-encoded word array and return it with each text's offset.

    A space is prepended to each non-empty text so its first word is segmented like any other.
    """
    data, offsets = utf8_bytes(texts)
    starts = np.unique(offsets[offsets < len(data)])
    data = np.insert(data, starts, ord(" "))
    offsets = offsets + np.searchsorted(starts, offsets)
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = ~vocabulary.joined_bytes[data[:-1], data[1:]]
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(boundaries, offsets)


def _compute_edits(
    best_ids: np.ndarray, base_offset: int, spans: list[tuple[int, int]], pieces: list
) -> list:
    return [
        (start - base_offset, end - base_offset, ids)
        for (start, end), ids in zip(spans, pieces)
        if ids != best_ids[start:end].tolist()
    ]


def _decode_to_bytes(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of ids to bytes, stripping the leading space added during encoding."""
    unknown_id = len(vocabulary.spellings) - 1
    ids = id_lists.values
    in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, unknown_id))
    piece_bytes = vocabulary.spellings.take(
        pc.if_else(in_vocab, ids, unknown_id)
    ).fill_null(b"")
    offsets = id_lists.offsets.to_numpy()
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, piece_bytes, mask=id_lists.is_null()), b""
    )
    stripped = pc.binary_replace_slice(joined, 0, 1, "")
    return pc.if_else(pc.starts_with(joined, " "), stripped, joined)
