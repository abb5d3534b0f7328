"""Feature vectors for text blocks: layout, DOM path and hashed word features.

No class name has a hard-coded meaning. Each name on the path is only qualified by a marker for its
element's category, since "sidebar" means one thing on a small element and another on an element
that contains the page title.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa

from separatrix.llm.batches import split_words, to_bytes
from separatrix.llm.extraction.blocks import Block, Element, collect_ancestors

PATH_BITS = 448
WORD_BITS = 6

# Column ranges of a block's feature vector.
LAYOUT = slice(0, 9)
PATH = slice(LAYOUT.stop, LAYOUT.stop + PATH_BITS)
WORDS = slice(PATH.stop, PATH.stop + 2**WORD_BITS)
WIDTH = WORDS.stop

# Markers for small, large and title-containing elements. An element is large if it contains more
# than the fraction below of the page's non-link text.
_PATH_MARKERS = ("", "+", "^")
_LARGE_TEXT_FRACTION = 0.6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_path_vocabulary(pages: Iterable[list[Block]]) -> dict[str, int]:
    """Map the path tokens with the highest document frequency to column indices."""
    counts = Counter()
    for outline in map(_PageOutline, pages):
        counts.update(
            {token for element in outline.elements for token in outline.steps(element)}
        )
    top_tokens = sorted(counts, key=lambda token: (-counts[token], token))[:PATH_BITS]
    return {token: index for index, token in enumerate(top_tokens)}


def get_feature_indices(
    names: Sequence[str], vocabulary: Mapping[str, int]
) -> list[np.ndarray]:
    """Return the feature indices of ``names`` for each path marker."""
    token_groups = ([marker + name for name in names] for marker in _PATH_MARKERS)
    index_groups = (
        [vocabulary[token] for token in tokens if token in vocabulary]
        for tokens in token_groups
    )
    return [PATH.start + np.array(indices, int) for indices in index_groups]


def vectorize_blocks(
    pages: Sequence[list[Block]], vocabulary: Mapping[str, int]
) -> np.ndarray:
    """Build a feature matrix with one row per block across all pages."""
    blocks = [block for page in pages for block in page]
    vectors = np.zeros((len(blocks), WIDTH), np.float32)
    if blocks:
        outlines = list(map(_PageOutline, pages))
        vectors[:, LAYOUT] = [row for outline in outlines for row in outline.layout()]
        paths = b"".join(
            path for outline in outlines for path in outline.paths(vocabulary)
        )
        vectors[:, PATH] = np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(
            len(blocks), -1
        )
        vectors[:, WORDS] = _hashed_word_features([block.text for block in blocks])
    return vectors


class _PageOutline:
    """A page's elements, with each one's text length and whether it contains a title."""

    def __init__(self, blocks: list[Block]):
        self.blocks = blocks
        self.elements = collect_ancestors(blocks)
        # ``chars`` counts all non-link text; ``mass`` counts only that of nearby paragraphs.
        self.chars, self.mass = (
            dict.fromkeys([None, *self.elements], 0.0) for _ in range(2)
        )
        self.titled = {
            element for element in self.elements if element.tag in ("h1", "main")
        }
        for block in blocks:
            self._weigh(block)
        for element in reversed(self.elements):
            self.chars[element.parent] += self.chars[element]
            if element in self.titled:
                self.titled.add(element.parent)
        for element in self.elements:
            self.mass[element] = max(self.mass[element], self.mass[element.parent])

    def steps(self, element: Element) -> list[str]:
        """Return an element's path tokens: its names, prefixed with its category marker."""
        is_large = self.chars[element] > _LARGE_TEXT_FRACTION * self.chars[None]
        marker = _PATH_MARKERS[2 if element in self.titled else int(is_large)]
        return [marker + name for name in element.names]

    def paths(self, vocabulary: Mapping[str, int]) -> list[bytes]:
        """Return a bitmask per block of the in-vocabulary tokens on its path from the root."""
        path_masks = {None: 0}
        for element in self.elements:
            bits = {
                1 << vocabulary[token]
                for token in self.steps(element)
                if token in vocabulary
            }
            path_masks[element] = path_masks[element.parent] | sum(bits)
        return [
            path_masks[block.element].to_bytes(PATH_BITS // 8) for block in self.blocks
        ]

    def layout(self) -> list[tuple]:
        """Return each block's layout features: size, link density, context and page landmarks."""
        max_mass = max(self.mass.values()) or 1
        total_chars = self.chars[None] or 1
        tags = {element.tag for element in self.elements}
        titled_tags = {element.tag for element in self.titled if element}
        landmarks = "main" in tags, "article" in titled_tags, "h1" in tags
        rows = []
        for index, block in enumerate(self.blocks):
            length = len(block.text).bit_length() / 12
            position = (index + 0.5) / len(self.blocks)
            context_features = (self.mass[block.element] / max_mass) ** 4, self.chars[
                block.box.parent
            ] / total_chars
            block_features = (
                block.link_share,
                block.is_heading,
                min(length, 1),
                position,
            )
            rows.append((*block_features, *context_features, *landmarks))
        return rows

    def _weigh(self, block: Block) -> None:
        """Add a block's non-link length to its container, and half to the container's parent."""
        chars = len(block.text) * (1 - block.link_share)
        container = block.box
        if container.tag not in ("div", "section", "td") and container.parent:
            container = container.parent
        self.chars[block.element] += chars
        self.mass[container] += chars
        self.mass[container.parent or container] += chars / 2


def _hashed_word_features(texts: list[str]) -> np.ndarray:
    """Return square-root term frequencies, hashing words by length and first and last two bytes."""
    words, text_indices = split_words(pa.array(texts, pa.large_string()))
    data, offsets = to_bytes(words)
    first, last = offsets[:-1], offsets[1:] - 1
    key = (last - first).astype(np.uint64)
    for position in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        key = key << 8 | data[position]
    buckets = text_indices << WORD_BITS | (
        key * _HASH_MULTIPLIER >> 64 - WORD_BITS
    ).astype(np.int64)
    counts = np.bincount(buckets, minlength=len(texts) << WORD_BITS).reshape(
        len(texts), -1
    )
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))
