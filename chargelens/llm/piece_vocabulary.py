"""Load a SentencePiece model's pieces and scores, and index the pieces in a byte trie."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from chargelens.errors import ConfigurationError, MissingInputError
from chargelens.llm.piece_merges import MergeOrder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

NO_PIECE = -1

# The symbol that represents a space in SentencePiece model files.
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Lookup arrays indexed by piece id, with an extra entry for ``NO_PIECE``, and a byte trie.

    The transition into trie node ``n`` is stored as ``parent * 256 + byte`` at index ``n - 1`` of
    ``transitions``, and ``piece_of_node[n]`` is the piece ending at that node. The root is node 0.
    ``joined_bytes[a, b]`` is true if any piece contains byte ``a`` directly followed by byte ``b``.
    """

    spellings: pa.Array
    scores: np.ndarray
    is_character: np.ndarray
    piece_of_byte: np.ndarray
    transitions: pd.Index
    piece_of_node: np.ndarray
    joined_bytes: np.ndarray
    merge_order: MergeOrder | None


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a model with byte fallback, by default from the ``TOKENIZER_DIR`` directory.

    Unigram scores are log-probabilities and are used as is. BPE models store only ranks, which
    define the merge order and are converted to log-probabilities using Zipf's law.
    """
    path = Path(
        model_file or Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), DEFAULT_MODEL)
    )
    if not path.is_file():
        raise MissingInputError(
            f"No model at {path}; name one, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    ids = range(len(model))
    byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
    if len(byte_ids) != 256:
        raise ConfigurationError(
            f"{path} has no byte fallback, so it cannot encode every text."
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    texts = {
        i: model.id_to_piece(i).replace(_SPACE_MARK, " ")
        for i in ids
        if not any(is_special(i) for is_special in special_checks)
    }

    scores = np.array([model.get_score(i) for i in ids])
    scores_are_ranks = np.array_equal(scores, scores.round())
    merge_order = (
        MergeOrder(texts, np.append(scores, -np.inf)) if scores_are_ranks else None
    )
    if scores_are_ranks:
        inverse_ranks = 1 / np.arange(1, len(texts) + 1)
        scores[list(texts)] = np.log(inverse_ranks / inverse_ranks.sum())
    scores[list(byte_ids.values())] = scores[list(texts)].min()

    id_to_bytes = {i: text.encode() for i, text in texts.items()}
    transitions, piece_of_node = _build_trie(id_to_bytes)
    joined_bytes = np.zeros((256, 256), bool)
    for pair in {
        pair for piece_bytes in id_to_bytes.values() for pair in pairwise(piece_bytes)
    }:
        joined_bytes[pair] = True
    id_to_bytes |= {i: bytes([byte]) for byte, i in byte_ids.items()}
    return Vocabulary(
        pa.array([*(id_to_bytes.get(i, b"") for i in ids), "\ufffd".encode()]),
        np.append(scores, -np.inf),
        np.array([len(texts.get(i, "")) == 1 for i in (*ids, NO_PIECE)]),
        np.array([byte_ids[byte] for byte in range(256)], np.int32),
        pd.Index(transitions),
        np.array(piece_of_node, np.int32),
        joined_bytes,
        merge_order,
    )


def _build_trie(id_to_bytes: dict[int, bytes]) -> tuple[Sequence[int], Sequence[int]]:
    transitions: dict[int, int] = {}
    piece_of_node = {}
    for piece, piece_bytes in id_to_bytes.items():
        node = 0
        for byte in piece_bytes:
            node = transitions.setdefault(node * 256 + byte, len(transitions) + 1)
        piece_of_node[node] = piece
    return list(transitions), [
        piece_of_node.get(node, NO_PIECE) for node in range(len(transitions) + 1)
    ]
