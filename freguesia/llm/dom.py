"""A lenient HTML parser that builds DOM trees with runs of visible text as leaves. Accepts any string."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

ROOT, TEXT = "#page", "#text"

_BLOCK_TAGS = set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = set(
    "audio button canvas label object select svg template video".split()
)
# End-tag patterns for elements whose content is neither markup nor visible text.
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.I)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<!(?=--).*?(?:--!?>|\Z)|<[!?/][^>]*+>?",
    re.S,
)
_RELEVANT_ATTRIBUTE = re.compile(r"\b(?:class|id|role|hidden|style|data-label)\b", re.I)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")


@dataclass(slots=True)
class TextRun:
    """Contiguous text within a single parent element and block. ``node`` is the index of its leaf node."""

    node: int
    block: int
    parts: list[str] = field(default_factory=list)
    n_chars: int = 0
    n_link_chars: int = 0


class Forest:
    """DOM trees for multiple pages, with nodes indexed in document order. Each root is its own parent.

    The root represents ``<body>``. Inline elements become nodes only if an attribute can identify or hide them.
    """

    def __init__(self, pages: list[str]):
        self.parents: list[int] = []
        self.depths: list[int] = []
        self.tags: list[str] = []
        self.attributes: list[str] = []
        self.runs: list[TextRun] = []
        self._block = 0
        for page in pages:
            self._read(page)

    def _read(self, page: str) -> None:
        self._open, self._n_open, self._run, self._link_depth = [], Counter(), None, 0
        self._open.append(self._add(ROOT, ""))
        pos = 0
        while markup := _MARKUP.search(page, pos):
            if markup.start() > pos:
                self._text(page[pos : markup.start()])
            pos, (is_end_tag, tag, attributes) = markup.end(), markup.groups()
            if not tag or (tag := tag.lower()) in ("html", "head"):
                continue
            if is_end_tag:
                self._end(tag)
            elif tag == "body":
                self.attributes[self._open[0]] = attributes
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(page, pos).start()
            else:
                self._start(tag, attributes)
        self._text(page[pos:])
        self._block += 1

    def _add(self, tag: str, attributes: str) -> int:
        node = len(self.tags)
        self.parents.append(self._open[-1] if self._open else node)
        self.depths.append(len(self._open))
        self.tags.append(tag)
        self.attributes.append(attributes)
        self._run = None
        return node

    def _text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text))
        n_chars = len(text.strip())
        if not self._run:
            if not n_chars and not (self.runs and self.runs[-1].block == self._block):
                return
            self._run = TextRun(self._add(TEXT, ""), self._block)
            self.runs.append(self._run)
        self._run.parts.append(text)
        self._run.n_chars += n_chars
        self._run.n_link_chars += n_chars if self._link_depth else 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS or "-" in tag
        if is_block:
            self._end("p")
            while self.tags[self._open[-1]] in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._end(self.tags[self._open[-1]])
        if tag == "br":
            self._text(" ")
        elif tag in _VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        elif (
            is_block
            or tag in _CONTROL_TAGS
            or (attributes and _RELEVANT_ATTRIBUTE.search(attributes))
        ):
            self._open.append(self._add(tag, attributes))
            self._n_open[tag] += 1
        if tag == "a":
            self._link_depth = len(self._open)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or "-" in tag:
            self._block, self._run = self._block + 1, None
        if self._n_open.get(tag):
            closed_tag, self._run = None, None
            while closed_tag != tag:
                closed_tag = self.tags[self._open.pop()]
                self._n_open[closed_tag] -= 1
        if tag == "a" or len(self._open) < self._link_depth:
            self._link_depth = 0
