"""Extract the main text of web pages using tag-path ratios (Wu et al., 2013).

An article's blocks tend to share a tag path with a large amount of text and punctuation. These
features are computed for each path and combined into one score. Scores are then smoothed over the
tree, so a short heading or list inherits part of its article's score. Blocks on paths that score
above a threshold are kept as content. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from chargelens.llm.batches import map_texts
from chargelens.llm.html_blocks import Block, TagPath, parse_blocks

# Decay factors applied when a score propagates out of an element or into a wrapper.
OUTWARD_DECAY = 0.2
WRAPPER_DECAY = 0.3
WRAPPER_TAGS = frozenset({"div", "center"})

# Weight for text outside <article> or <main> when the page has text inside one of them.
OUTSIDE_ARTICLE_WEIGHT = 0.02

# Otherwise, the element enclosing the title is treated as the article if it reaches this fraction
# of the top score. A lower score suggests a site name and tagline.
MIN_TITLED_SHARE = 0.25

# Boost the page title, which is short and often sits a level or two above the body text.
TITLE_BOOST = 30.0

MAX_LINK_DENSITY = 0.8

_PUNCTUATION = re.compile("[.,;:!?…،।、。！，？]")


def extract_main_text(pages: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Replace the ``html`` column with ``text``: the content blocks in order, one per line.

    A path is content if its smoothed score is at least ``threshold`` times the page's highest
    unsmoothed score. Character references are decoded and whitespace within a block is collapsed.

    Returns one row per input row. Null, empty or boilerplate-only HTML produces an empty string.
    Unclosed and unmatched tags are tolerated, and paths with tied scores are all kept. Other
    columns pass through unchanged, except that an existing ``text`` column is overwritten.
    """
    extract_batch = partial(_extract_text_batch, threshold=threshold)
    return map_texts(pages, "html", extract_batch, "text string", keep_input=False)


def extract_page_text(html: str, threshold: float = 0.35) -> str:
    """Extract the main text from a single HTML page."""
    paths, blocks = parse_blocks(html)
    blocks_by_path = defaultdict(list)
    for block in blocks:
        if not block.path.is_furniture:
            blocks_by_path[block.path].append(block)
    scores = {
        path: _score_blocks(path_blocks)
        for path, path_blocks in blocks_by_path.items()
        if path.tag == "h1" or _link_density(path_blocks) <= MAX_LINK_DENSITY
    }
    article_paths = {
        path for path in scores if path.in_article
    } or _find_paths_near_title(paths, scores)
    for path in scores.keys() - article_paths:
        scores[path] *= OUTSIDE_ARTICLE_WEIGHT

    smoothed = _smooth_scores(paths, scores)
    if title_paths := [path for path in scores if path.tag == "h1"]:
        smoothed[max(title_paths, key=smoothed.get)] *= TITLE_BOOST
    cutoff = threshold * max(scores.values(), default=0)
    content_paths = {path for path in scores if smoothed[path] >= cutoff}
    return "\n".join(block.text for block in blocks if block.path in content_paths)


def _extract_text_batch(pages: pa.Array, threshold: float) -> list[list[str]]:
    return [[extract_page_text(html, threshold) for html in pages.to_pylist()]]


def _link_density(blocks: Sequence[Block]) -> float:
    return sum(block.linked * len(block.text) for block in blocks) / _total_text_length(
        blocks
    )


def _total_text_length(blocks: Sequence[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def _score_blocks(blocks: Sequence[Block]) -> float:
    """Return the geometric mean of total and per-block non-link length and punctuation count."""
    length = 1 + _total_text_length(blocks) * (1 - _link_density(blocks))
    punct_count = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    return (
        length * (length / len(blocks)) * punct_count * (punct_count / len(blocks))
    ) ** 0.25


def _find_paths_near_title(
    paths: Sequence[TagPath], scores: dict[TagPath, float]
) -> set[TagPath]:
    """Return the paths in the smallest subtrees that contain a title and substantial body text."""
    min_body_score = MIN_TITLED_SHARE * max(scores.values(), default=0)
    has_title = {path for path in scores if path.tag == "h1"}
    has_body = {path for path in scores if scores[path] >= min_body_score} - has_title
    for path in reversed(paths[1:]):
        for path_set in (has_title, has_body):
            if path in path_set:
                path_set.add(path.parent)
    common_ancestors = has_title & has_body
    subtree_paths = common_ancestors - {path.parent for path in common_ancestors}
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _smooth_scores(
    paths: Sequence[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Add the scores of all other paths to each path's score, decayed by distance in the tree.

    ``paths`` must list parents first. Scores are aggregated bottom-up, then propagated top-down.
    """
    base_scores = {path: scores.get(path, 0.0) for path in paths}
    child_scores = dict.fromkeys(paths, 0.0)
    upward_scores = {}
    for path in reversed(paths[1:]):
        in_same_article = path.parent.in_article and path.tag != "article"
        upward_scores[path] = base_scores[path] + child_scores[path] * (
            1 if in_same_article else OUTWARD_DECAY
        )
        child_scores[path.parent] += upward_scores[path]

    smoothed = {paths[0]: base_scores[paths[0]] + child_scores[paths[0]]}
    for path in paths[1:]:
        outside_score = smoothed[path.parent] - upward_scores[path]
        decay = WRAPPER_DECAY if path.tag in WRAPPER_TAGS else 1
        smoothed[path] = base_scores[path] + child_scores[path] + outside_score * decay
    return smoothed
