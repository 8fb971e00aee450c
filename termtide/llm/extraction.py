"""Extract the main text of web pages with a conditional random field (CRF) over the DOM tree.

Each node is boilerplate, a frame (a wrapper around the article), or content. Unary potentials come
from its markup, names and text statistics, and pairwise parent-child potentials add context, so a
one-word paragraph inside an article is kept while a long reader comment is dropped. One upward and
one downward pass of belief propagation give each text node's probability of being content.
"""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from termtide.llm.arrays import Ragged, lengths_to_offsets
from termtide.llm.html_tree import INLINE_TAGS, TEXT_TAG, PageTree
from termtide.llm.tasks import Columns, draw, map_slices
from termtide.llm.tree_field import NodeFeatures, Forest, TreeCRF, fit_tree_crf
from termtide.scaling.partitions import repartition_small_input

TRAINING_PAGES = 1_000
MAX_STEPS = 1_000

BOILERPLATE, FRAME, CONTENT = _STATES = range(3)

# Pairwise potentials are shared by nodes of the same kind: text, prose elements, or other.
_PROSE_TAGS = "p h1 h2 h3 h4 h5 h6 li dt dd tbody thead tr th blockquote pre figcaption caption header"
_TAG_KINDS = {TEXT_TAG: 0} | dict.fromkeys([*_PROSE_TAGS.split(), *INLINE_TAGS], 1)
_OTHER_KIND = 2

_LENGTH_BIN_EDGES = (1, 12, 30, 80, 200, 600)
_LINK_BIN_EDGES = (0.01, 0.3, 0.6, 0.9)
_SHARE_BIN_EDGES = (0.03, 0.1, 0.25, 0.5, 0.75, 0.999)
_COUNT_BIN_EDGES = (1, 2, 3, 5, 9)
_MEASURES, _LEVELS = 9, 8
_MEASURED_FEATURES = _MEASURES * (_OTHER_KIND + 1) * _LEVELS
_PENALTY = 0.2
_MIN_ARTICLE_PROBABILITY = 0.02


def _first_true(*conditions: np.ndarray) -> np.ndarray:
    return np.select(conditions, range(len(conditions)), len(conditions))


class Extractor(NamedTuple):
    """The feature ids of the tags and hints seen in training, and the fitted CRF."""

    names: dict[str, int]
    field: TreeCRF


class _PageForest:
    """The DOM trees of a batch of pages, combined into one forest."""

    def __init__(self, html: Sequence[str]) -> None:
        self.trees = list(map(PageTree, html))
        self.offsets = lengths_to_offsets([len(tree.tags) for tree in self.trees])
        self.page = np.repeat(np.arange(len(html)), np.diff(self.offsets))
        self.tags = list(chain.from_iterable(tree.tags for tree in self.trees))
        self.hints = list(chain.from_iterable(tree.hints for tree in self.trees))
        self.kinds = np.array([_TAG_KINDS.get(tag, _OTHER_KIND) for tag in self.tags])
        parents = self.column("parents") + self.offsets[self.page]
        self.forest = Forest(parents, self.column("depths"))

    def column(self, name: str) -> np.ndarray:
        """Concatenate the per-node attribute ``name`` across all trees."""
        return np.fromiter(
            chain.from_iterable(getattr(t, name) for t in self.trees), np.int64
        )

    def names(self) -> list[tuple[int, str]]:
        """Return ``(node, feature name)`` pairs for each node's tag and hints."""
        features = {
            (node, word) for node, words in enumerate(self.hints) for word in words
        }
        # The parent tag distinguishes an article header from a site header.
        headers = (node for node, tag in enumerate(self.tags) if tag == "header")
        features |= {
            (node, f"<{self.tags[self.forest.parents[node]]} header>")
            for node in headers
        }
        return [(node, f"<{tag}>") for node, tag in enumerate(self.tags)] + sorted(
            features
        )

    def per_page(self, reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` per page and broadcast the result to each node of that page."""
        return reduction.reduceat(values, self.offsets[:-1])[self.page]

    def _place_to_first(self, mask: np.ndarray) -> np.ndarray:
        """Classify each node's position relative to the first node on its page where ``mask`` is set.

        The categories are: no such node, before, ancestor, same node, descendant, after.
        """
        node = np.arange(len(mask))
        subtree_end = node + self.forest.subtree_totals(np.ones_like(node))
        first = self.per_page(np.minimum, np.where(mask, node, len(node)))
        first_end = np.append(subtree_end, 0)[first]
        missing = first == len(node)
        return _first_true(
            missing, subtree_end <= first, node < first, node == first, node < first_end
        )

    def _kinship(self, main: np.ndarray) -> np.ndarray:
        """Classify each node's relation to its page's ``main`` container.

        The categories are: same node, parent, same hints, sibling, other.
        """
        node = np.arange(len(main))
        parents = self.forest.parents
        hint_hashes = np.array(
            [hash(tuple(words)) if words else 0 for words in self.hints]
        )
        same_hints = (hint_hashes == hint_hashes[main]) & (hint_hashes != 0)
        return _first_true(
            node == main, node == parents[main], same_hints, parents == parents[main]
        )

    def _measures(self) -> list[np.ndarray]:
        """Compute binned features for each node's length, link density, prose share and position."""
        forest = self.forest
        tags = np.array(self.tags, object)
        chars = forest.subtree_totals(self.column("chars"))
        prose = chars - forest.subtree_totals(self.column("link_chars"))
        is_container = self.kinds == _OTHER_KIND
        paragraph_chars = (
            np.bincount(forest.parents, prose * ~is_container, len(tags)) * is_container
        )
        max_chars = self.per_page(np.maximum, paragraph_chars)
        main = self.per_page(
            np.maximum, np.arange(len(tags)) * (paragraph_chars == max_chars)
        )
        is_title = (tags == "h1") & (prose > 0)
        distance = np.where(is_title, np.abs(np.arange(len(tags)) - main), len(tags))
        next_tag = np.roll(tags, -1)
        return [
            np.digitize(chars, _LENGTH_BIN_EDGES),
            np.digitize((chars - prose) / np.maximum(chars, 1), _LINK_BIN_EDGES),
            np.digitize(
                prose / np.maximum(self.per_page(np.maximum, prose), 1),
                _SHARE_BIN_EDGES,
            ),
            np.digitize(paragraph_chars / np.maximum(max_chars, 1), _SHARE_BIN_EDGES),
            np.digitize(
                np.bincount(forest.parents, ~is_container, len(tags)), _COUNT_BIN_EDGES
            ),
            _first_true(
                next_tag == "h1",
                next_tag == "p",
                next_tag == TEXT_TAG,
                np.roll(is_container, -1),
            ),
            self._kinship(main),
            self._place_to_first(
                is_title & (distance == self.per_page(np.minimum, distance))
            ),
            self._place_to_first(tags == "article"),
        ]

    def evidence(self, feature_ids: dict[str, int]) -> NodeFeatures:
        """Build the features of all nodes, skipping names missing from ``feature_ids``."""
        binned = [
            (i * (_OTHER_KIND + 1) + self.kinds) * _LEVELS + bins
            for i, bins in enumerate(self._measures())
        ]
        known = [
            (node, feature_ids[name])
            for node, name in self.names()
            if name in feature_ids
        ]
        nodes, features = np.array(known, np.int64).reshape(-1, 2).T
        nodes = np.append(np.tile(np.arange(len(self.tags)), _MEASURES), nodes)
        return NodeFeatures(self.forest, self.kinds, nodes, np.append(binned, features))

    def labelled_states(self) -> np.ndarray:
        """Derive each node's target state from the labels.

        Nodes with labelled text are content from the element that encloses all of it downwards,
        and frames above that element. All other nodes are boilerplate.
        """
        labels = self.column("labels")
        n_labelled = self.forest.subtree_totals(
            labels * (self.kinds == _TAG_KINDS[TEXT_TAG])
        )
        encloses_all = (n_labelled == self.per_page(np.maximum, n_labelled)) & (
            self.kinds == _OTHER_KIND
        )
        node = np.arange(len(n_labelled))
        is_frame = (
            encloses_all
            & (labels == 0)
            & (node < self.per_page(np.maximum, node * encloses_all))
        )
        return np.select([n_labelled == 0, is_frame], [BOILERPLATE, FRAME], CONTENT)


def sanitized_html() -> Column:
    """Return the ``html`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return coalesce(make_valid_utf8(col("html").cast("string")), lit("")).alias("html")


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_steps: int = MAX_STEPS,
) -> Extractor:
    """Fit on a hash-based sample of up to ``max_pages`` labelled pages; at least one is required.

    In their ``html``, ``data-content="1"`` marks the elements whose text should be extracted, and
    ``data-content="0"`` excludes elements nested in those. The attribute is never a feature.
    """
    sample = draw(labelled_pages.select(sanitized_html()), max_pages, "html").toArrow()
    if not len(sample):
        raise ValueError("there are no labelled pages to learn from")
    pages = _PageForest(sample["html"].to_pylist())
    names = sorted({name for _, name in pages.names()})
    feature_ids = {name: i for i, name in enumerate(names, _MEASURED_FEATURES)}
    shape = _MEASURED_FEATURES + len(names), _OTHER_KIND + 1, len(_STATES)
    crf = fit_tree_crf(
        pages.evidence(feature_ids), pages.labelled_states(), shape, _PENALTY, max_steps
    )
    return Extractor(feature_ids, crf)


def extract_main_texts(html: Sequence[str], extractor: Extractor) -> list[str]:
    """Return each page's text from the nodes, if any, that are more likely content than not.

    The highest text-node probability on a page estimates the probability that it has an article.
    """
    pages = _PageForest(html)
    marginals, _, _ = extractor.field.infer(pages.evidence(extractor.names))
    content_prob = marginals[:, CONTENT] * (pages.kinds == _TAG_KINDS[TEXT_TAG])
    article_prob = np.maximum(
        pages.per_page(np.maximum, content_prob), _MIN_ARTICLE_PROBABILITY
    )
    is_content = Ragged(content_prob > article_prob / 2, pages.offsets)
    return [
        tree.text(mask.tolist()) for tree, mask in zip(pages.trees, is_content.rows())
    ]


def extract_text(pages: DataFrame, extractor: Extractor) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` for every row, without a shuffle.

    Character references are decoded, blocks are joined in page order, and whitespace is collapsed
    to single spaces. Null or empty HTML and pages without an article produce empty text. Malformed
    markup is parsed on a best-effort basis. Duplicate rows and rows with null ids or URLs are kept.
    Long pages are not truncated, other columns are ignored, and empty input produces no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = extract_main_texts(batch["html"].to_pylist(), extractor)
        return batch["page_id"], batch["url"], texts, list(map(len, texts))

    input_df = pages.select(
        col("page_id").cast("bigint"), col("url").cast("string"), sanitized_html()
    )
    schema = "page_id bigint, url string, text string, n_chars bigint"
    return map_slices(
        repartition_small_input(input_df), extract_batch, schema, by="html"
    )
