"""Extract the main text of web pages using shallow features of their text blocks.

Each page is parsed into blocks, and a decision tree classifies each block by the word count and link
density of the block and its two neighbours (Kohlschütter et al., "Boilerplate Detection using Shallow Text
Features", 2010). Those features cannot distinguish a user comment from a paragraph, so the tree also uses
markup features. Pages are processed independently, with no shuffle.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from cofferlake.llm.decision_tree import Split, predict_label, fit_tree
from cofferlake.llm.html_blocks import UNMARKED, Block, parse_text_blocks
from cofferlake.llm.labelled_blocks import LABELLED_PAGES
from cofferlake.llm.texts import apply_text_udf

# The tree splits on the markup features first, then learns separate rules for each branch.
MARKUP_FEATURES = 2


class BlockFeatures(NamedTuple):
    """The classifier's input features for one block.

    `placement` is 1 inside the page's highest-ranked content container, -1 outside, and 0 if the page has none.
    `group_share` is the non-link word count of the block's group, relative to the highest such count on the page.
    """

    furniture: bool
    placement: int
    link_density: float
    words: int
    previous_link_density: float
    previous_words: int
    next_link_density: float
    next_words: int
    heading: bool
    group_share: float


def extract_block_features(blocks: Sequence[Block]) -> list[BlockFeatures]:
    """Compute the features of each block on a page, padding both ends with an empty neighbour."""
    best_container = max(
        (block.container for block in blocks if not block.furniture), default=UNMARKED
    )
    words_by_group = Counter()
    for block in blocks:
        words_by_group[block.group] += (
            0 if block.furniture else block.words * (1 - block.link_density)
        )
    max_group_words = max([1, *words_by_group.values()])
    padded = [Block("", 0), *blocks, Block("", 0)]
    return [
        BlockFeatures(
            block.furniture,
            (
                0
                if best_container == UNMARKED
                else 1 if block.container == best_container else -1
            ),
            block.link_density,
            block.words,
            previous_block.link_density,
            previous_block.words,
            next_block.link_density,
            next_block.words,
            block.heading,
            words_by_group[block.group] / max_group_words,
        )
        for previous_block, block, next_block in zip(padded, blocks, padded[2:])
    ]


def train_block_tree(
    pages: Iterable[Sequence[tuple[bool, Block]]] = LABELLED_PAGES, max_depth: int = 8
) -> Split | bool:
    """Train the block classifier on a small set of pages, each a list of `(is_main_text, block)` pairs."""
    features, labels = [], []
    for page in pages:
        features += extract_block_features([block for _, block in page])
        labels += [is_main_text for is_main_text, _ in page]
    return fit_tree(
        np.array(features, float),
        np.array(labels, bool),
        max_depth,
        leading=MARKUP_FEATURES,
    )


def extract_main_text(html: str, tree: Split | bool) -> str:
    """Return the blocks classified as main text, in page order and separated by blank lines."""
    blocks = parse_text_blocks(html)
    return "\n\n".join(
        block.text
        for block, features in zip(blocks, extract_block_features(blocks))
        if predict_label(tree, features)
    )


def with_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add `text` by running `extract_main_text` on the full `html`. It is empty if `html` is null or has no main text."""
    return pages.withColumn(
        "text",
        apply_text_udf(lambda html: extract_main_text(html, tree), "string", "html"),
    )
