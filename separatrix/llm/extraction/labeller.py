"""Main text extraction from web pages using a recurrent block classifier."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from separatrix.functions.arrow import to_vector
from separatrix.llm.batches import (
    lengths_to_offsets,
    split_by_size,
    map_slices,
    concat_ranges,
)
from separatrix.llm.extraction import features
from separatrix.llm.extraction.blocks import Block, leaf_blocks
from separatrix.llm.extraction.lessons import (
    BOILERPLATE_NAMES,
    SyntheticPageGenerator,
    LabelledPage,
    infer_weak_labels,
)
from separatrix.llm.extraction.lstm import Batch, BiLSTM
from separatrix.llm.rows import sanitize_text
from separatrix.llm.samples import sample_texts

_PAGES_PER_BATCH = 24
# Maximum number of consecutive blocks from one page in a training sequence.
_WINDOW = 64


@dataclass(frozen=True)
class BlockLabeller:
    """A bidirectional LSTM that classifies each block of a page as content or boilerplate."""

    network: BiLSTM
    vocabulary: Mapping[str, int]

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        html: str = "html",
        sample_size: int = 200,
        max_page_bytes: int = 200_000,
        seed: int = 0,
        **training: int,
    ) -> BlockLabeller:
        """Train on at most ``sample_size`` distinct pages of up to ``max_page_bytes`` each."""
        html_df = pages.select(sanitize_text(html).alias("text"))
        html_df = html_df.where(F.octet_length("text") <= max_page_bytes)
        sample_df = sample_texts(html_df, sample_size, seed)
        return cls.train(
            sample_df.toArrow().sort_by("place")["text"].to_pylist(), seed, **training
        )

    @classmethod
    def train(
        cls,
        htmls: Sequence[str],
        seed: int = 0,
        n_layouts: int = 2000,
        units: int = 24,
        n_batches: int = 800,
    ) -> BlockLabeller:
        """Train on weakly labelled pages plus ``n_layouts`` pages generated from the input text."""
        pages = list(map(leaf_blocks, htmls))
        rng = np.random.default_rng(seed)
        generator = SyntheticPageGenerator(
            [block.text for page in pages for block in page[:_WINDOW]], seed
        )
        examples = [
            (page, labels) for page in pages if (labels := infer_weak_labels(page))
        ]
        examples += [generator.lesson() for _ in range(n_layouts)]
        vocabulary = features.build_path_vocabulary(page for page, _ in examples)
        network = BiLSTM.random(features.WIDTH, units, rng)
        network.fit(_make_batches(examples, vocabulary, rng), n_batches)
        return cls(network, vocabulary)

    def extract(self, pages: DataFrame, html: str = "html") -> DataFrame:
        """Add or replace ``text`` with all of each page's content blocks, joined by blank lines.

        Menus, headers, footers, sidebars, notices, adverts, forms and reader comments are removed,
        as are scripts, styles and hidden elements. Blocks with a content probability of at least
        0.5 are kept. Character references are decoded, and whitespace within a block is collapsed
        to a single space. Null pages and pages without content yield an empty string. Malformed
        HTML is parsed on a best-effort basis. Rows are not shuffled or merged.
        """
        text = map_slices(
            self.main_texts, sanitize_text(html), "string", slice_bytes=1 << 20
        )
        return pages.withColumn("text", text)

    def main_texts(self, htmls: pa.Array) -> pa.Array:
        """Return the main text of each page in an Arrow array, as described in ``extract``."""
        pages = [leaf_blocks(html) for html in to_vector(htmls)]
        texts = []
        for chunk in split_by_size(np.fromiter(map(len, pages), np.int64), 8192):
            texts += (
                "\n\n".join(b.text for b in blocks)
                for blocks in self._content(pages[chunk])
            )
        return pa.array(texts, pa.string())

    def _content(self, pages: Sequence[list[Block]]) -> Iterator[Iterator[Block]]:
        lengths = np.fromiter(map(len, pages), np.int64)
        vectors = features.vectorize_blocks(pages, self.vocabulary)
        is_content = self.network.probabilities(vectors, lengths) >= 0.5
        return map(compress, pages, np.split(is_content, lengths.cumsum()))


def _make_batches(
    examples: Sequence[LabelledPage],
    vocabulary: Mapping[str, int],
    rng: np.random.Generator,
) -> Iterator[Batch]:
    """Yield training batches, grouping pages of similar length to reduce time steps per batch."""
    examples = sorted(examples, key=lambda example: len(example[1]))
    sizes = np.array([len(labels) for _, labels in examples])
    labels = np.concatenate([y for _, y in examples])
    offsets = lengths_to_offsets(sizes)
    vectors = np.empty((len(labels), features.WIDTH), np.uint8)
    for chunk in split_by_size(sizes, 8192):
        unquantized = features.vectorize_blocks(
            [page for page, _ in examples[chunk]], vocabulary
        )
        vectors[offsets[chunk.start] : offsets[chunk.stop]] = np.rint(unquantized * 255)
    boilerplate_indices = features.get_feature_indices(BOILERPLATE_NAMES, vocabulary)
    while True:
        draws = rng.integers(len(sizes)) + rng.integers(
            len(sizes) // 2 + 1, size=_PAGES_PER_BATCH
        )
        pages = draws % len(sizes)
        lengths = np.minimum(sizes[pages], _WINDOW)
        rows = concat_ranges(
            offsets[pages] + rng.integers(sizes[pages] - lengths + 1), lengths
        )
        batch = vectors[rows]
        for (
            columns
        ) in boilerplate_indices:  # Permute names so each is seen in every context.
            batch[:, columns] = batch[:, rng.permutation(columns)]
        yield batch / np.float32(255), lengths, labels[rows]
