"""Extract the main text of web pages with a graphical model over their DOM trees.

Each node has one of three states: ``CONTENT`` (main content), ``FRAME`` (an ancestor of content) or
``CLUTTER`` (boilerplate such as menus, adverts and comments). Parent-child potentials propagate evidence: a
paragraph in the comments section is classified as boilerplate, while an element that contains the article
is not, even if it is named like a sidebar. Belief propagation runs up and down each tree, and text is kept
where the marginal probability of ``CONTENT`` is high.

Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined
in document order by a blank line. Each page is parsed in full and classified from its HTML alone, without a
shuffle. A null or empty page, or one without an article, produces an empty string.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.llm import page_examples
from freguesia.llm.batches import map_chunks, sanitize_text
from freguesia.llm.dom import Forest
from freguesia.llm.page_features import (
    N_EDGE_KINDS,
    N_FEATURES,
    parse_attributes,
    extract_features,
)
from freguesia.llm.tree_model import TreeModel, Trees

STATES = FRAME, CONTENT, CLUTTER = range(3)
MIN_PROBABILITY = 0.5
MAX_TRAINING_PAGES = 2_000

_MAX_VOICES = 12
_LABELS = {"content": CONTENT, "clutter": CLUTTER}


def labels_to_states(forest: Forest, trees: Trees) -> np.ndarray:
    """Derive each node's target state from the ``data-label`` attributes."""
    labels = [
        _LABELS.get(parse_attributes(attrs).get("data-label"), 0)
        for attrs in forest.attributes
    ]
    is_content = trees.inherit(np.array(labels)) == CONTENT
    return np.select(
        [is_content, trees.sum_below(is_content) > 0], [CONTENT, FRAME], CLUTTER
    )


def extract_texts(forest: Forest, trees: Trees, keep_mask: np.ndarray) -> list[str]:
    """Return, for each page, the text of the leaf nodes selected by ``keep_mask``."""
    node_to_page = (
        np.searchsorted(trees.roots, np.arange(len(keep_mask)), "right") - 1
    ).tolist()
    selected_runs = (run for run in forest.runs if keep_mask[run.node])
    blocks = [[] for _ in trees.roots]
    for (page, _), runs in itertools.groupby(
        selected_runs, lambda run: (node_to_page[run.node], run.block)
    ):
        blocks[page].append(
            " ".join("".join(part for run in runs for part in run.parts).split())
        )
    return ["\n\n".join(filter(None, page_blocks)) for page_blocks in blocks]


@dataclass(frozen=True)
class MainTextExtractor:
    model: TreeModel
    min_probability: float = MIN_PROBABILITY

    @classmethod
    def train(
        cls,
        labelled_pages: DataFrame,
        max_pages: int = MAX_TRAINING_PAGES,
        html_column: str = "html",
    ) -> "MainTextExtractor":
        """Train on up to ``max_pages`` pages whose article is marked with ``data-label="content"``.

        Boilerplate inside the article is marked with ``data-label="clutter"``. Labels are not used as features.
        """
        pages = labelled_pages.select(sanitize_text(html_column).alias("html"))
        sample = (
            pages.orderBy(F.xxhash64("html"))
            .limit(max_pages)
            .toArrow()["html"]
            .to_pylist()
        )
        if not sample:
            raise ValueError("There are no labelled pages to learn from.")
        forest = Forest(sample)
        trees = Trees(forest.parents, forest.depths)
        n_states = len(STATES)
        initial_model = TreeModel(
            np.zeros((N_FEATURES, n_states)),
            np.zeros((N_EDGE_KINDS, n_states, n_states)),
        )
        return cls(
            initial_model.fitted(
                trees, *extract_features(forest, trees), labels_to_states(forest, trees)
            )
        )

    @classmethod
    def standard(cls, spark: SparkSession) -> "MainTextExtractor":
        """Train on the built-in synthetic pages, for use when no labelled data is available."""
        return cls.train(page_examples.generate_labelled_pages(spark))

    def main_texts(self, pages: pa.Array) -> pa.Array:
        """Return the main text of each page in a batch."""
        forest = Forest(pages.to_pylist())
        trees = Trees(forest.parents, forest.depths)
        marginals, _ = self.model.marginals(
            trees, *extract_features(forest, trees), _MAX_VOICES
        )
        return pa.array(
            extract_texts(forest, trees, marginals[:, CONTENT] >= self.min_probability),
            pa.string(),
        )

    def extract(
        self, pages: DataFrame, html_column: str = "html", into: str = "text"
    ) -> DataFrame:
        """Add or replace the column ``into`` with each page's main text."""
        return pages.withColumn(
            into,
            map_chunks(
                lambda: self.main_texts, pa.string(), sanitize_text(html_column)
            ),
        )
