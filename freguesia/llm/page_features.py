"""Markup, text and position features of DOM nodes for the content extraction model."""

import re
from collections.abc import Iterator

import numpy as np

from freguesia.llm.dom import ROOT, TEXT, Forest
from freguesia.llm.tree_model import Trees

# The model treats tags in the same group as equivalent. Unlisted tags default to the first group, inline.
_TAG_GROUPS = {
    "inline": "",
    "root": ROOT,
    "text": TEXT,
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p pre blockquote address figure figcaption caption details summary",
    "text box": "",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th",
    "box": "div section center",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form",
    "furniture": "nav menu footer aside dialog",
    "control": "audio button canvas fieldset label legend object select svg template video",
}
# Keywords found in class names, ids and roles, grouped by boilerplate category.
CLUTTER_KEYWORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar tabs skip toc",
    "header": "header masthead topbar logo branding",
    "footer": "footer foot copyright colophon contentinfo legal",
    "sidebar": "sidebar side aside rail widget widgets complementary related recommended trending popular teaser",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay dialog disclaimer paywall banner",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "form": "newsletter subscribe signup login search share sharing social tags",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback",
}
CONTENT_WORDS = "article content post entry story main body text prose"

N_VALUES = 64
N_FEATURES = 12 * N_VALUES
N_EDGE_KINDS = 2 * len(_TAG_GROUPS)

_GROUP_IDS = {name: index for index, name in enumerate(_TAG_GROUPS)}
_TAG_TO_GROUP_ID = {
    tag: _GROUP_IDS[name] for name, tags in _TAG_GROUPS.items() for tag in tags.split()
}
_HINT_IDS = {
    name: index for index, name in enumerate(["none", *CLUTTER_KEYWORDS, "hidden"])
}
_WORD_TO_HINT_ID = {
    word: _HINT_IDS[name]
    for name, words in CLUTTER_KEYWORDS.items()
    for word in words.split()
}
_CONTENT_WORDS = set(CONTENT_WORDS.split())
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }


def _classify_markup(tag: str, attributes: str) -> tuple[int, int, bool]:
    """Return an element's tag group id, its boilerplate hint id and whether it has a content keyword."""
    values = {} if tag == ROOT else parse_attributes(attributes)
    names = [values.get(name, "") for name in ("class", "id", "role", "itemprop")] + [
        tag
    ] * ("-" in tag)
    words = [word.lower() for word in _NAME_PART.findall(" ".join(names))]
    hint = max((_WORD_TO_HINT_ID.get(word, 0) for word in words), default=0)
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _INVISIBLE.search(values.get("style", ""))
    ):
        hint = _HINT_IDS["hidden"]
    group = _TAG_TO_GROUP_ID.get(tag, _GROUP_IDS["box" if "-" in tag else "inline"])
    return group, hint, not _CONTENT_WORDS.isdisjoint(words)


def _to_bitmask(*flags: np.ndarray) -> np.ndarray:
    return sum(flag.astype(np.int64) << bit for bit, flag in enumerate(flags))


class _NodeFeatures:
    """Per-node markup and text statistics, and the features derived from them."""

    def __init__(self, forest: Forest, trees: Trees):
        elements = list(zip(forest.tags, forest.attributes))
        element_ids = {element: index for index, element in enumerate(set(elements))}
        classified = np.array([_classify_markup(*element) for element in element_ids])
        self.groups, self.hints, self.named_content = classified[
            list(map(element_ids.get, elements))
        ].T
        self.trees, self.parents = trees, trees.parents
        self.roots = np.maximum.accumulate(
            np.where(self.are("root"), np.arange(len(elements)), 0)
        )

        self.own_chars, self.own_links = np.zeros((2, len(elements)), np.int64)
        leaves = [run.node for run in forest.runs]
        self.own_chars[leaves] = [run.n_chars for run in forest.runs]
        self.own_links[leaves] = [run.n_link_chars for run in forest.runs]

        # Markup suggests boilerplate for marked nodes and main content for landmarks. Either signal can be wrong.
        self.is_marked = (self.hints > 0) | self.are(
            "header", "form", "furniture", "control"
        )
        self.is_landmark = ~self.is_marked & (
            self.are("article", "main") | self.are("box") & (self.named_content > 0)
        )
        self.chars = trees.sum_below(self.own_chars)
        self.groups[self._text_boxes()] = _GROUP_IDS["text box"]
        self.is_container = ~self.are(
            "inline",
            "root",
            "text",
            "title",
            "heading",
            "paragraph",
            "text box",
            "list",
        )
        self.in_landmark, self.has_landmark = trees.inherit(
            self.is_landmark
        ), self.holding(self.is_landmark)
        self.has_title = self.holding(self.are("title"))

    def are(self, *groups: str) -> np.ndarray:
        return np.isin(self.groups, [_GROUP_IDS[name] for name in groups])

    def holding(self, mask: np.ndarray) -> np.ndarray:
        return self.trees.sum_below(mask) > 0

    def _text_boxes(self) -> np.ndarray:
        """Flag text-only containers used as paragraphs: three or more siblings with most of their parent's text."""
        has_block_child = (
            np.bincount(self.parents, ~self.are("inline", "text"), len(self.parents))
            > 0
        )
        is_plain = self.are("box") & ~(
            has_block_child | self.is_marked | self.is_landmark
        )
        n_siblings, sibling_chars = (
            np.bincount(self.parents, is_plain * n)[self.parents]
            for n in (1, self.chars)
        )
        return (
            is_plain
            & (n_siblings >= 3)
            & (2 * sibling_chars > self.chars[self.parents])
        )

    def markup_features(self) -> Iterator[np.ndarray]:
        yield 2 * self.groups + self.are("root")[self.parents]
        yield 2 * self.hints + self.named_content
        yield _to_bitmask(
            self.is_marked, self.has_landmark, self.has_title, self.in_landmark
        )

    def place_features(self) -> Iterator[np.ndarray]:
        yield _to_bitmask(
            self.has_landmark,
            self.in_landmark,
            self.has_landmark[self.roots],
            self.is_container,
        )
        is_article = self.is_landmark & self.are("article")
        has_article = self.holding(is_article)
        yield _to_bitmask(
            has_article,
            self.trees.inherit(is_article),
            has_article[self.parents],
            self.is_marked,
        )
        cumulative_titles = np.cumsum(self.are("title"))
        title_flags = (
            self.has_title,
            self.has_title[self.parents],
            self.has_title[self.roots],
        )
        yield _to_bitmask(
            *title_flags,
            cumulative_titles > cumulative_titles[self.roots],
            self.is_container
        )

    def text_features(self) -> Iterator[np.ndarray]:
        chars = self.chars
        link_chars = self.trees.sum_below(self.own_links)
        yield np.digitize(chars, (1, 16, 64, 256, 1024))
        link_density = np.digitize(
            link_chars / np.maximum(chars, 1), (0.01, 0.15, 0.4, 0.7, 0.95)
        )
        yield 4 * link_density + _to_bitmask(self.is_container, self.in_landmark)
        n_paragraphs = np.digitize(
            self.trees.sum_below(self.are("paragraph", "text box")), (1, 2, 4, 8)
        )
        yield 4 * n_paragraphs + _to_bitmask(self.is_marked, chars == chars[self.roots])

    def share_features(self) -> Iterator[np.ndarray]:
        """Yield features for each node's share of non-link text, excluding marked boilerplate without a title."""
        is_excluded = self.trees.inherit(self.is_marked & ~self.has_title)
        text_chars = self.trees.sum_below(
            np.where(is_excluded, 0, self.own_chars - self.own_links)
        )
        share_bucket = np.digitize(
            text_chars / np.maximum(text_chars[self.roots], 1),
            (0.05, 0.2, 0.5, 0.75, 0.999),
        )
        share_bucket = np.select([is_excluded, self.is_container], [6, share_bucket], 7)
        yield 8 * share_bucket + _to_bitmask(
            self.has_landmark, self.in_landmark, self.has_landmark[self.roots]
        )

        max_child_chars = np.zeros_like(text_chars)
        np.maximum.at(
            max_child_chars, self.parents, np.where(self.are("root"), 0, text_chars)
        )
        is_largest = text_chars >= max_child_chars[self.parents]
        parent_has_paragraph = (
            np.bincount(
                self.parents, self.are("paragraph", "text box"), len(text_chars)
            )[self.parents]
            > 0
        )
        yield _to_bitmask(
            is_largest, parent_has_paragraph, self.is_container, is_excluded
        )
        # When one cell or container has most of the page's text, its siblings are peripheral content.
        has_dominant_sibling = ~is_largest & (
            2 * max_child_chars[self.parents] > text_chars[self.roots]
        )
        yield _to_bitmask(
            has_dominant_sibling,
            self.is_container,
            self.are("table")[self.parents],
            self.in_landmark,
        )


def extract_features(forest: Forest, trees: Trees) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of feature indices and the parent edge type for each node."""
    nodes = _NodeFeatures(forest, trees)
    columns = [
        *nodes.markup_features(),
        *nodes.place_features(),
        *nodes.text_features(),
        *nodes.share_features(),
    ]
    return (
        np.stack(columns).T + N_VALUES * np.arange(len(columns)),
        2 * nodes.groups + nodes.is_marked,
    )
