"""Vectorised matching of short character-class patterns at every position in a text.

A regular expression restarts at each character, which is slow for patterns that begin with
something as common as a letter. Here each class is evaluated once per distinct character.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np


class Characters:
    """A non-empty text as an array of code points."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
        self._distinct = np.flatnonzero(np.bincount(self.codes))
        self._masks: dict[str, np.ndarray] = {}

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map ``func`` over the text, evaluating it once per distinct character."""
        lookup = np.zeros(self._distinct[-1] + 1, dtype)
        lookup[self._distinct] = [func(chr(code)) for code in self._distinct.tolist()]
        return lookup.take(self.codes)

    def find(self, *classes: str) -> np.ndarray:
        """Return the start indices where consecutive characters match ``classes``, with overlap."""
        is_match = np.ones(max(len(self.codes) - len(classes) + 1, 0), bool)
        for offset, pattern in enumerate(classes):
            is_match &= self._mask(pattern)[offset : offset + len(is_match)]
        return np.flatnonzero(is_match)

    def _mask(self, pattern: str) -> np.ndarray:
        if pattern not in self._masks:
            match = re.compile(pattern).match
            self._masks[pattern] = self.mapped(
                lambda character: bool(match(character)), bool
            )
        return self._masks[pattern]
