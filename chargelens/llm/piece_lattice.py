"""Forward Viterbi and backward A* over the piece lattices of words (Nagata, 1994; Kudo, 2018)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa

from chargelens.llm.batches import concat_ranges, utf8_bytes
from chargelens.llm.piece_vocabulary import NO_PIECE, Vocabulary

# For BPE models, the penalty on a piece that merging would not produce as the last piece of the
# word prefix ending there. It outweighs any probability difference, so the best path matches BPE.
OUT_OF_ORDER_PENALTY = 1000.0


class Lattices:
    """Concatenated lattices for a batch of non-empty words, with the forward pass precomputed.

    Word ``w`` spans nodes ``first[w]`` to ``last[w]``, one per byte boundary. For each node,
    ``forward`` is the score of the best path from the start of the word, and ``regret`` is the
    score gap between the best and second-best paths.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = utf8_bytes(words)
        self.first = offsets[:-1] + np.arange(len(words))
        self.last = offsets[1:] + np.arange(len(words))
        self._scores = vocabulary.scores
        next_byte = np.full(len(data) + len(words), -1, np.int16)
        next_byte[concat_ranges(self.first, np.diff(offsets))] = data
        self._pieces = _match_pieces(next_byte, vocabulary)
        self._out_of_order = np.zeros(self._pieces.shape, bool)
        self._follows = vocabulary.merge_order and vocabulary.merge_order.remembering()
        self._run_forward()
        self._arcs: dict[int, list[tuple[float, int, int]]] = {}

    def best_paths(self) -> pa.ListArray:
        """Return the piece ids on each word's best path."""
        on_path = np.zeros(len(self.forward), bool)
        nodes = self.last
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - self._best_length[nodes]
            nodes = nodes[self._best_length[nodes] > 0]
        ends = np.flatnonzero(on_path)
        offsets = np.append(np.searchsorted(ends, self.first), len(ends)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, self._best_piece[ends])

    def paths(self, word_ids: Sequence[int]) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield ``(loss, piece ids per word)`` for every path through the words, best first.

        The A* search runs backward. The forward score is an exact heuristic, so hypotheses are
        ranked by their accumulated loss relative to the best path. Ties are broken in LIFO order,
        so one path is completed before another is started.
        """
        start_nodes = self.first[word_ids].tolist()
        end_nodes = self.last[word_ids].tolist()
        tiebreaker = count(0, -1)
        queue = [(0.0, next(tiebreaker), len(word_ids) - 1, end_nodes[-1], None)]
        while queue:
            loss, _, word_idx, node, suffix = heapq.heappop(queue)
            if node == start_nodes[word_idx] and word_idx > 0:
                word_idx, node = word_idx - 1, end_nodes[word_idx - 1]
            if node > start_nodes[word_idx]:
                for arc_loss, length, piece in self._arcs_into(node):
                    hypothesis = (
                        loss + arc_loss,
                        next(tiebreaker),
                        word_idx,
                        node - length,
                        (word_idx, piece, suffix),
                    )
                    heapq.heappush(queue, hypothesis)
                continue
            pieces = [[] for _ in word_ids]
            while suffix:
                word_idx, piece, suffix = suffix
                pieces[word_idx].append(piece)
            yield loss, pieces

    def _run_forward(self) -> None:
        """Run the Viterbi forward pass one byte at a time, vectorised across words."""
        max_length, n_nodes = self._pieces.shape
        self.forward = np.zeros(n_nodes)
        self.regret = np.full(n_nodes, np.inf)
        self._best_length = np.zeros(n_nodes, np.int16)
        self._best_piece = np.full(n_nodes, NO_PIECE, np.int32)
        nodes, end_nodes = self.first, self.last
        for offset in count(1):
            is_active = nodes < end_nodes
            nodes = nodes[is_active] + 1
            end_nodes = end_nodes[is_active]
            if not len(nodes):
                break
            scores = self._scores_into(nodes, min(offset, max_length))
            best_idx = scores.argmax(axis=0), np.arange(len(nodes))
            self.forward[nodes], self._best_length[nodes] = (
                scores[best_idx],
                best_idx[0] + 1,
            )
            self._best_piece[nodes] = self._pieces[best_idx[0], nodes]
            scores[best_idx] = -np.inf
            # Nodes inside a multibyte character have no arcs in or out, so their NaNs are harmless.
            with np.errstate(invalid="ignore"):
                margin = self.forward[nodes] - scores.max(axis=0)
            self.regret[nodes] = np.minimum(
                self.regret[nodes - best_idx[0] - 1], margin
            )

    def _scores_into(self, nodes: np.ndarray, max_length: int) -> np.ndarray:
        """Return the best path scores by final piece length (rows) and end node (columns)."""
        row, column = np.nonzero(self._pieces[:max_length, nodes] != NO_PIECE)
        ends = nodes[column]
        starts = ends - row - 1
        pieces = self._pieces[row, ends]
        arc_scores = self._scores[pieces]
        if self._follows:
            out_of_order = ~self._follows(self._best_piece[starts], pieces)
            self._out_of_order[row, ends] = out_of_order
            arc_scores -= OUT_OF_ORDER_PENALTY * out_of_order
        scores = np.full((max_length, len(nodes)), -np.inf)
        scores[row, column] = self.forward[starts] + arc_scores
        return scores

    def _arcs_into(self, node: int) -> list[tuple[float, int, int]]:
        """Return ``(loss, length, piece id)`` for each incoming arc, with the Viterbi arc last."""
        if node not in self._arcs:
            forward_score, arcs = self.forward.item, []
            for row, piece in enumerate(self._pieces[:, node].tolist()):
                if piece != NO_PIECE:
                    penalty = OUT_OF_ORDER_PENALTY * self._out_of_order.item(row, node)
                    score = forward_score(node - row - 1) + (
                        self._scores.item(piece) - penalty
                    )
                    arcs.append((forward_score(node) - score, row + 1, piece))
            self._arcs[node] = sorted(arcs, reverse=True)
        return self._arcs[node]


def _match_pieces(next_byte: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Walk the trie to build a matrix with the ``n``-byte piece ending at each node in row ``n - 1``.

    Byte fallback is used only for characters that have no piece of their own.
    """
    needs_fallback = next_byte >= 0
    positions = np.flatnonzero(needs_fallback)
    trie_nodes = np.zeros(len(positions), np.int64)
    rows = []
    while len(positions) or not rows:
        trie_nodes = (
            vocabulary.transitions.get_indexer(trie_nodes * 256 + next_byte[positions])
            + 1
        )
        positions += 1
        pieces = vocabulary.piece_of_node[trie_nodes]
        rows.append(np.full(len(next_byte), NO_PIECE, np.int32))
        rows[-1][positions] = pieces
        character_ends = positions[vocabulary.is_character[pieces]]
        for offset in range(1, len(rows) + 1):
            needs_fallback[character_ends - offset] = False
        is_active = (trie_nodes > 0) & (next_byte[positions] >= 0)
        positions = positions[is_active]
        trie_nodes = trie_nodes[is_active]
    fallback_positions = np.flatnonzero(needs_fallback)
    rows[0][fallback_positions + 1] = vocabulary.piece_of_byte[
        next_byte[fallback_positions]
    ]
    return np.stack(rows)
