"""Deobfuscate words such as ``1d10t``, ``i d i o t`` and ``idioooot``.

The text is modelled as the output of a noisy channel that substitutes look-alike characters,
inserts separators and repeats letters. Each character in a suspicious span has several candidate
decodings. Viterbi decoding finds the most likely path through this lattice under the channel model
and a character n-gram language model trained on the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise, product
from statistics import median_high

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens.llm.batches import (
    map_in_arrow_chunked,
    offsets,
    concat_ranges,
    utf8_bytes,
)
from chargelens.llm.characters import Characters

# Model vocabulary: the word boundary, a to z, and one symbol for all other letters.
BOUNDARY, OTHER_LETTER, SYMBOLS = 0, 27, 28
ORDER = 4
NUM_CONTEXTS = SYMBOLS ** (ORDER - 1)

# Common leetspeak characters, mapped to the letters they can replace.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = " ._-*~/"

# Channel model log-probabilities. By default, an unchanged character has no penalty.
SUBSTITUTION_LOG_PROB = -1.0
LITERAL_LOOK_ALIKE_LOG_PROB = -9.0
INSERTED_SEPARATOR_LOG_PROB = -2.0
# Nearly all spaces are real word breaks, so they need a larger penalty to avoid merging words.
INSERTED_SPACE_LOG_PROB = -5.0
SPACED_WORD_BREAK_LOG_PROB = -0.5
DOUBLED_CHAR_LOG_PROB = -4.5
ELONGATION_LOG_PROB = -0.3

# Exponent applied to the counts. Obfuscated words are rare, so frequent words would dominate.
DAMPING = 0.35

# A word is decoded if it matches one of these patterns, has an unusual repetition or spaced-out
# characters, or scores higher when joined to an adjacent word.
_LETTER, _LOOK_ALIKE = r"[^\W\d_]", "[0-9@$!|+*]"
_OBFUSCATION_PATTERNS = (
    (_LOOK_ALIKE, _LETTER),
    (_LETTER, "[0-9@$]"),
    (_LETTER, _LOOK_ALIKE, "[0-9]"),
    (_LETTER, "[._~/-]", _LETTER),
)
_SINGLE, _GAP = r"[\w@$!]", "[ ._*~/-]"
_SPACED_WORD = re.compile(
    rf"(?<!{_SINGLE}){_SINGLE}(?:{_GAP}++{_SINGLE}){{2,}}(?![\w@$])"
)
_SEPARATOR_RUN = re.compile(f"{_GAP}+")
# A double letter is unusual if its surrounding n-gram has a relative frequency below this value.
_USUAL_SHARE = 1e-6
_INVISIBLE = re.compile(r"[\xad\u200b-\u200d\u2060\ufeff]")
_SPAN_CACHE_SIZE = 100_000


def count_ngrams(documents: DataFrame) -> np.ndarray:
    """Return corpus-wide counts of symbol n-grams of length ``ORDER`` as a fixed-size array."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_to_symbol = np.full(256, OTHER_LETTER, np.int32)
        byte_to_symbol[:128] = [_symbol_id(chr(byte).lower()) for byte in range(128)]
        counts = np.zeros(SYMBOLS**ORDER, np.int64)
        for batch in batches:
            data, _ = utf8_bytes(batch["text"])
            # Skip UTF-8 continuation bytes and collapse consecutive word boundaries.
            symbols = byte_to_symbol[data[data & 0xC0 != 0x80]]
            symbols = symbols[1:][symbols[1:] + symbols[:-1] != BOUNDARY]
            ngram_ids = np.zeros(max(len(symbols) - ORDER + 1, 0), np.int32)
            for offset in range(ORDER):
                ngram_ids = (
                    ngram_ids * SYMBOLS + symbols[offset : offset + len(ngram_ids)]
                )
            counts += np.bincount(ngram_ids, minlength=len(counts))
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    padded = documents.select(
        F.concat_ws("", F.lit(" "), "text", F.lit(" ")).alias("text")
    )
    totals = (
        map_in_arrow_chunked(padded, "text", count_partition, "gram long, count long")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(SYMBOLS**ORDER)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
    return counts.reshape((SYMBOLS,) * ORDER)


def smooth_ngram_counts(counts: np.ndarray) -> np.ndarray:
    """Return Witten-Bell smoothed P(symbol | context), resetting the context at each word."""
    backoff_probs = (
        smooth_ngram_counts(counts.sum(axis=0))
        if counts.ndim > 1
        else np.full(SYMBOLS, 1 / SYMBOLS)
    )
    num_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    probs = (counts + num_distinct * backoff_probs) / (
        counts.sum(axis=-1, keepdims=True) + num_distinct
    )
    for axis in range(1, counts.ndim - 1):
        probs[(slice(None),) * axis + (BOUNDARY,)] = backoff_probs.take(
            BOUNDARY, axis - 1
        )
    return probs


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield each character's (candidate, log-probability) pairs. An empty candidate deletes it."""
    spacing_positions = _find_spacing_separators(span)
    trailing_punct_start = len(span.rstrip("!?.,*"))
    repeat_log_probs = _repeat_log_probs(span)
    for pos, character in enumerate(span):
        letters = LOOK_ALIKES.get(character, "") if pos < trailing_punct_start else ""
        literal_log_prob = LITERAL_LOOK_ALIKE_LOG_PROB if letters else 0.0
        candidates = [(letter, SUBSTITUTION_LOG_PROB) for letter in letters]
        if character in SEPARATORS:
            literal_log_prob += SPACED_WORD_BREAK_LOG_PROB * (pos in spacing_positions)
            candidates.append(
                ("", _insertion_log_prob(character) * (pos not in spacing_positions))
            )
        elif pos in repeat_log_probs:
            candidates.append(("", repeat_log_probs[pos]))
        yield [(character, literal_log_prob), *candidates]


class Deobfuscator:
    """Text decoder backed by a character language model built from ``count_ngrams`` output."""

    def __init__(self, counts: np.ndarray):
        self.log_probabilities = (
            np.log(smooth_ngram_counts(counts**DAMPING)).astype(np.float32).ravel()
        )
        self.is_usual = counts > _USUAL_SHARE * counts.sum()

    def __getstate__(self) -> dict:
        return {"log_probabilities": self.log_probabilities, "is_usual": self.is_usual}

    def restore(self, text: str) -> str:
        """Lowercase the text and replace each suspicious span with its most likely decoding."""
        return self.restore_all([text])[0]

    def restore_all(self, texts: Iterable[str]) -> list[str]:
        """Apply ``restore`` to a batch of texts in one scan. Spans never cross a line break."""
        texts = [_INVISIBLE.sub("", text.lower()) for text in texts]
        joined = "\n" + "\n".join(texts) + "\n"
        text_offsets = 1 + offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        spans = self._suspicious_spans(Characters(joined))
        spans_by_text = np.split(
            spans, np.searchsorted(spans[:, 0], text_offsets[1:-1])
        )
        restored = []
        for (pos, next_start), text_spans in zip(
            pairwise(text_offsets.tolist()), spans_by_text
        ):
            parts = []
            for start, end in text_spans.tolist():
                parts += joined[pos:start], self._cached_decode(joined[start:end])
                pos = end
            restored.append("".join(parts) + joined[pos : next_start - 1])
        return restored

    def decode(self, span: str) -> str:
        """Viterbi-decode the span's lattice, using the n-gram context as the state."""
        get_log_prob = self.log_probabilities.item

        def transition(context: int, symbol: int | None) -> tuple[int, float]:
            if symbol is None or symbol == context == BOUNDARY:
                return context, 0.0
            ngram_id = context * SYMBOLS + symbol
            return (
                BOUNDARY if symbol == BOUNDARY else ngram_id % NUM_CONTEXTS
            ), get_log_prob(ngram_id)

        paths = {BOUNDARY: (0.0, None)}
        for candidates in build_lattice(span):
            next_paths = {}
            for candidate, channel_log_prob in candidates:
                symbol = _symbol_id(candidate) if candidate else None
                for context, (score, backpointer) in paths.items():
                    state, lm_log_prob = transition(context, symbol)
                    score += channel_log_prob + lm_log_prob
                    if state not in next_paths or score > next_paths[state][0]:
                        next_paths[state] = score, (candidate, backpointer)
            paths = next_paths

        _, backpointer = paths[
            max(paths, key=lambda s: paths[s][0] + transition(s, BOUNDARY)[1])
        ]
        decoded_chars = []
        while backpointer:
            candidate, backpointer = backpointer
            decoded_chars.append(candidate)
        return "".join(reversed(decoded_chars))

    def _suspicious_spans(self, text: Characters) -> np.ndarray:
        """Return (start, end) of each word to decode. ``text`` must be wrapped in line breaks."""
        codes = text.codes
        symbols = text.mapped(_symbol_id, np.uint8)
        doubles = np.flatnonzero((codes[:-1] == codes[1:]) & (symbols[1:] != BOUNDARY))
        is_usual = self.is_usual[
            *(symbols[doubles + offset] for offset in range(-1, ORDER - 1))
        ]
        repeats = doubles[~is_usual | (codes[doubles + 2] == codes[doubles])]
        matches = np.concatenate(
            [repeats, *(text.find(*pattern) for pattern in _OBFUSCATION_PATTERNS)]
        )

        is_break = text.mapped(str.isspace, bool)
        starts, ends = _find_enclosing_spans(matches, is_break).T
        obfuscated_pos = concat_ranges(starts, ends - starts)
        symbols[obfuscated_pos] = text.mapped(_deobfuscated_symbol_id, np.uint8)[
            obfuscated_pos
        ]

        # Consecutive separators form one gap, indexed by the next non-separator character.
        non_separator_pos = text.find(f"(?!{_GAP})")
        gaps = np.flatnonzero(np.diff(non_separator_pos) > 1) + 1
        starts = non_separator_pos[gaps - 1] + 1
        ends = non_separator_pos[gaps]
        channel_log_probs = np.add.reduceat(
            text.mapped(_insertion_log_prob, np.float32), starts
        )
        is_removable = (
            self._gains(symbols[non_separator_pos], gaps) + channel_log_probs > 0
        )
        is_removable |= _is_between_single_chars(text, non_separator_pos, gaps)
        is_break[concat_ranges(starts[is_removable], (ends - starts)[is_removable])] = (
            False
        )
        return _find_enclosing_spans(np.append(matches, starts[is_removable]), is_break)

    def _gains(self, symbols: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        """Return the log-probability gain of removing each gap, maximized over nearby splits."""
        context_size = ORDER - 1
        symbols, positions = (
            np.pad(symbols, context_size).astype(np.int32),
            gaps + context_size,
        )
        can_split = symbols == BOUNDARY
        can_split[1:] |= symbols[:-1] == BOUNDARY
        can_split[positions] = True

        def iter_fragment_masks(step: int) -> Iterator[tuple[int, np.ndarray]]:
            is_alpha = np.ones(len(gaps), bool)
            for length in range(1, ORDER):
                is_alpha = is_alpha & (
                    symbols[positions + step * length - (step > 0)] != BOUNDARY
                )
                yield length, is_alpha & (
                    can_split[positions + step * length] | (length == context_size)
                )

        def score_sequence(context: np.ndarray | int, sequence: list) -> np.ndarray:
            log_prob = 0.0
            for symbol in sequence:
                context = context % NUM_CONTEXTS * SYMBOLS + symbol
                log_prob += self.log_probabilities.take(context)
            return log_prob

        gains = np.full(len(gaps), -np.inf)
        for (left_len, left_mask), (right_len, right_mask) in product(
            iter_fragment_masks(-1), iter_fragment_masks(1)
        ):
            gap_idx = np.flatnonzero(left_mask & right_mask)
            pos = positions[gap_idx]
            context = sum(symbols[pos - 1 - i] * SYMBOLS**i for i in range(left_len))
            suffix = [*(symbols[pos + i] for i in range(right_len)), BOUNDARY][
                :context_size
            ]
            split_score = score_sequence(context, [BOUNDARY]) + score_sequence(
                BOUNDARY, suffix
            )
            gains[gap_idx] = np.maximum(
                gains[gap_idx], score_sequence(context, suffix) - split_score
            )
        return gains

    @cached_property
    def _cached_decode(self):
        return lru_cache(_SPAN_CACHE_SIZE)(self.decode)


def _find_enclosing_spans(positions: np.ndarray, is_break: np.ndarray) -> np.ndarray:
    """Return (start, end) of each break-delimited span that contains any of ``positions``."""
    breaks = np.flatnonzero(is_break)
    next_break_idx = np.unique(np.searchsorted(breaks, positions))
    return np.column_stack([breaks[next_break_idx - 1] + 1, breaks[next_break_idx]])


def _is_between_single_chars(
    text: Characters, non_separator_pos: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return a mask of the gaps that separate three consecutive single characters."""
    pairs = np.flatnonzero(np.diff(gaps) == 1)
    first, second, third = (
        non_separator_pos[gaps[pairs] + offset] for offset in (-1, 0, 1)
    )
    pairs = pairs[
        np.isin(first - 1, text.find(r"[^\w@$!]", _SINGLE, _GAP))
        & np.isin(second - 1, text.find(_GAP, _SINGLE, _GAP))
        & np.isin(third - 1, text.find(_GAP, _SINGLE, r"[^\w@$]"))
    ]
    mask = np.zeros(len(gaps), bool)
    mask[pairs] = mask[pairs + 1] = True
    return mask


def _find_spacing_separators(span: str) -> set[int]:
    """Return separator positions in spaced-out words, capping each gap at the median width."""
    positions = set()
    for word in _SPACED_WORD.finditer(span):
        gaps = [
            range(*gap.span()) for gap in _SEPARATOR_RUN.finditer(span, *word.span())
        ]
        median_width = median_high(map(len, gaps))
        positions.update(pos for gap in gaps for pos in gap[:median_width])
    return positions


def _repeat_log_probs(span: str) -> dict[int, float]:
    """Map each position that may repeat the previous character to that repeat's log-probability."""
    runs, prev_letters = [], set()
    for pos, character in enumerate(span):
        if character not in SEPARATORS:
            letters = set(LOOK_ALIKES.get(character, character))
            if not letters & prev_letters:
                runs.append([])
            runs[-1].append(pos)
            prev_letters = letters
    return {
        pos: DOUBLED_CHAR_LOG_PROB if len(run) == 2 else ELONGATION_LOG_PROB
        for run in runs
        for pos in run[1:]
    }


def _insertion_log_prob(character: str) -> float:
    """Return the log-probability of inserting a separator into a word, or 0 for non-separators."""
    return (
        INSERTED_SPACE_LOG_PROB
        if character == " "
        else INSERTED_SEPARATOR_LOG_PROB * (character in SEPARATORS)
    )


def _deobfuscated_symbol_id(character: str) -> int:
    return _symbol_id(LOOK_ALIKES.get(character, character)[0])


def _symbol_id(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return OTHER_LETTER if character.isalpha() else BOUNDARY
