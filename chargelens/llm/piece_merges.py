"""BPE merge order expressed as a compatibility check on adjacent pieces.

A piece sequence is a valid BPE encoding if and only if each adjacent pair is the encoding of its
own text. This lets a lattice search enforce the merge order without performing any merges.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

# Number of slots in the pair compatibility cache (a prime).
_PAIR_CACHE_SIZE = 262_139


class MergeOrder:
    """Merge history of each piece: its first and last symbols and next merge priority per step.

    ``priorities`` has one entry per id, and higher priorities merge first. Ids with no text, such
    as byte pieces, never merge.
    """

    def __init__(self, texts: Mapping[int, str], priorities: np.ndarray):
        text_to_id = {text: piece for piece, text in texts.items()}
        n_ids = len(priorities)
        priority_by_text = {
            text: float(priorities[piece]) for text, piece in text_to_id.items()
        }
        merges = {
            text_to_id[text[:split]] * n_ids
            + text_to_id[text[split:]]: priority_by_text[text]
            for text in text_to_id
            for split in range(1, len(text))
            if text[:split] in text_to_id and text[split:] in text_to_id
        }
        self._merges = pd.Index(merges)
        self._merge_priority = np.array([*merges.values(), -np.inf], np.float32)

        max_steps = max(map(len, text_to_id))
        self._first, self._last = np.tile(
            np.arange(n_ids, dtype=np.int32)[:, None], (2, 1, max_steps)
        )
        self._next = np.full((n_ids, max_steps), -np.inf, np.float32)
        self._is_reachable = np.ones(n_ids, bool)
        for text, piece in text_to_id.items():
            symbols = list(text)
            for step in range(len(text) - 1):
                pair_priorities = [
                    priority_by_text.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                merge_idx = pair_priorities.index(max(pair_priorities))
                self._first[piece, step] = text_to_id.get(symbols[0], n_ids - 1)
                self._last[piece, step] = text_to_id.get(symbols[-1], n_ids - 1)
                self._next[piece, step] = pair_priorities[merge_idx]
                self._is_reachable[piece] &= pair_priorities[merge_idx] > -np.inf
                symbols[merge_idx : merge_idx + 2] = [
                    symbols[merge_idx] + symbols[merge_idx + 1]
                ]

    def follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check per pair that BPE forms ``right`` after ``left`` with no cross-boundary merge."""
        is_valid = self._is_reachable[right]
        pair_idx = np.arange(len(left))
        left_step = right_step = np.zeros_like(pair_idx)
        while len(pair_idx):
            left_state = (left[pair_idx], left_step)
            right_state = (right[pair_idx], right_step)
            boundary_key = (
                self._last[left_state].astype(np.int64) * len(self._next)
                + self._first[right_state]
            )
            boundary_priority = self._merge_priority[
                self._merges.get_indexer(boundary_key)
            ]
            # On equal priority, the leftmost merge is applied first.
            left_priority = self._next[left_state]
            right_priority = self._next[right_state]
            crosses_boundary = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )
            is_valid[pair_idx[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            left_step = (left_step + (left_priority >= right_priority))[is_active]
            right_step = (right_step + (left_priority < right_priority))[is_active]
            pair_idx = pair_idx[is_active]
        return is_valid

    def remembering(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return ``follows`` wrapped in a fixed-size cache. A left id of -1 maps to the last id."""
        n_ids = len(self._next)
        cache = np.full(_PAIR_CACHE_SIZE, -1)

        def cached_follows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pair_keys = left.astype(np.int64) % n_ids * n_ids + right
            entries = cache[pair_keys % len(cache)]
            if (is_miss := entries >> 1 != pair_keys).any():
                inverse, new_keys = pd.factorize(pair_keys[is_miss])
                new_entries = new_keys << 1 | self.follows(*np.divmod(new_keys, n_ids))
                cache[new_keys % len(cache)], entries[is_miss] = (
                    new_entries,
                    new_entries[inverse],
                )
            return entries & 1 == 1

        return cached_follows
