"""Synthetic labelled pages for training the default content extraction model.

The pages mimic the variety of real sites: semantic tags, containers with descriptive or opaque names, or layout
tables; long, short or missing articles; boilerplate inside the article; comments longer than the article; and
misleading wrappers.
"""

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from freguesia.llm.filler import word, words
from freguesia.llm.page_features import CONTENT_WORDS, CLUTTER_KEYWORDS

_CONTENT = ' data-label="content"'
_CLUTTER = ' data-label="clutter"'
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


class _SyntheticSite:
    """Page generator for a site with randomly chosen markup conventions."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)
        self.style = self.rng.choice(
            ["semantic", "semantic", "named", "named", "nameless"]
        )
        self.paragraph = self.rng.choice(["p", "p", "p", "p", "div"])

    def _words(self, min_words: int, max_words: int) -> str:
        return words(self.rng, min_words, max_words)

    def _maybe(
        self, probability: float, factory: Callable[..., str], *args: str
    ) -> str:
        return factory(*args) if self.rng.random() < probability else ""

    def _several(
        self, min_count: int, max_count: int, factory: Callable[[], str]
    ) -> str:
        return "".join(factory() for _ in range(self.rng.randint(min_count, max_count)))

    def _named(self, names: str) -> str:
        if self.style == "nameless":
            return self.rng.choice(["", f' class="x{word(self.rng)}"'])
        return f' {self.rng.choice(["class", "id"])}="{self.rng.choice(names.split())}"'

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int) -> str:
        if self.rng.random() < 0.3:
            return self._several(2, 6, lambda: f"{self._link(max_words)} | ")
        return f"<ul>{self._several(2, 6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _remark(self, max_words: int) -> str:
        text = f"{self._words(1, max_words)} {self._maybe(0.4, self._link)}"
        return self.rng.choice([text, f"<p>{text}</p>"])

    def _comment(self) -> str:
        tag = self.rng.choice(
            ["div", "li", "article" if self.style == "semantic" else "div"]
        )
        attr = self._maybe(
            0.7, self._named, "comment comment-body comment-content reply"
        )
        text = self._several(1, 2, lambda: f"<p>{self._words(3, 90)}</p>")
        body = self.rng.choice(
            [text, f"<div{self._named('text body content')}>{text}</div>"]
        )
        return (
            f"<{tag}{attr}><div>{self._link(2)} {self._words(0, 3)}</div>{body}</{tag}>"
        )

    def _teaser(self) -> str:
        tag = self.rng.choice(["div", "article" if self.style == "semantic" else "div"])
        return f"<{tag}><h3>{self._link(8)}</h3><p>{self._words(4, 25)}</p></{tag}>"

    def _filling(self, kind: str) -> str:
        heading = self._maybe(0.5, lambda: f"<h3>{self._words(1, 3)}</h3>")
        match kind:
            case "menu":
                return self._links(2)
            case "header":
                tag = self.rng.choice(["h1", "div", "div"])
                name = self.rng.choice([self._link(), self._words(1, 3)])
                extras = self._maybe(0.4, lambda: self._remark(12)) + self._maybe(
                    0.6, self._clutter, "menu"
                )
                return f"<{tag}>{name}</{tag}>{extras}"
            case "footer":
                return self._remark(40) + self._maybe(0.4, lambda: self._links(3))
            case "sidebar":
                choices = [
                    self._links(8),
                    self._remark(70),
                    self._several(1, 3, self._teaser),
                ]
                return heading + self.rng.choice(choices)
            case "form":
                controls = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
                return (
                    heading
                    + self._maybe(0.6, lambda: self._remark(25))
                    + self._maybe(0.7, str, controls)
                )
            case "comments":
                return heading + self._several(
                    1, 4, self.rng.choice([self._comment, lambda: self._remark(90)])
                )
        return self._remark(self.rng.choice([4, 20, 70]))

    def _clutter(self, kind: str) -> str:
        tag = self.rng.choice(["div", "div", "section"])
        attr = self._named(CLUTTER_KEYWORDS[kind])
        if (
            kind in _SEMANTIC_TAGS
            and self.style == "semantic"
            and self.rng.random() < 0.8
        ):
            tag = _SEMANTIC_TAGS[kind]
            attr = self._maybe(0.3, str, attr)
        elif self.rng.random() < 0.2:
            attr = attr.replace(
                '="', f'="{self.rng.choice(CONTENT_WORDS.split())}-'
            ) * (self.style != "nameless")
        return f"<{tag}{attr}{_CLUTTER}>{self._filling(kind)}</{tag}>"

    def _inner_clutter(self) -> str:
        tag = self.rng.choice(["p", "div", "span"])
        hidden = f"<{tag} hidden{_CLUTTER}>{self._words(1, 40)}</{tag}>"
        if self.style == "nameless":
            return self.rng.choice(
                [hidden, f"<button{_CLUTTER}>{self._words(1, 3)}</button>"]
            )
        kind = self.rng.choice(
            [
                "advert",
                "advert",
                "notice",
                "form",
                "sidebar",
                "menu",
                "footer",
                "comments",
            ]
        )
        line = f"<{tag}{self._named(CLUTTER_KEYWORDS[kind])}{_CLUTTER}>{self._words(1, 30)}</{tag}>"
        return self.rng.choice([hidden, line, *[self._clutter(kind)] * 4])

    def _prose(self) -> str:
        inline = self.rng.choice(
            [self._link(9), f'<span class="x">{self._words(1, 4)}</span>', "", "", ""]
        )
        return f"{self._words(1, self.rng.choice([3, 30, 90]))} {inline} {self._words(0, 6)}"

    def _block(self) -> str:
        def make_cell() -> str:
            return self.rng.choice([self._link(), *[self._words(1, 8)] * 5])

        rows = self._several(
            1, 2, lambda: f"<tr><td>{make_cell()}</td><td>{make_cell()}</td></tr>"
        )
        rare_blocks = [
            f"<h2>{self._words(1, 7)}</h2>",
            f"<ul>{self._several(1, 4, lambda: f'<li>{make_cell()}</li>')}</ul>",
            f"<blockquote><p>{self._prose()}</p></blockquote>",
            f"<table>{rows}</table>",
            f"<div>{self._prose()}</div>",
            f"<section><h2>{self._words(1, 5)}</h2><p>{self._prose()}</p></section>",
            f"<p>{self._link(9)}</p>",
            f"{self._prose()}<br>",
        ]
        default_block = f"<{self.paragraph}>{self._prose()}</{self.paragraph}>"
        return (
            self.rng.choice(rare_blocks) if self.rng.random() < 0.35 else default_block
        )

    def _article(self) -> str:
        title = self._maybe(0.85, lambda: f"<h1>{self._words(1, 12)}</h1>")
        if title and self.style != "nameless" and self.rng.random() < 0.25:
            tag, attr = (
                ("header", "")
                if self.style == "semantic"
                else ("div", ' class="post-header"')
            )
            title = f"<{tag}{attr}>{title}</{tag}>"
        n_blocks = self.rng.choices([1, 3, 6, 12, 60], [6, 6, 6, 6, 1])[0]
        body = self._several(
            1, n_blocks, lambda: self._block() + self._maybe(0.15, self._inner_clutter)
        )
        if self.rng.random() < 0.25:
            body = f"<div{self._named(CONTENT_WORDS)}>{body}</div>"
        tag, attr = "div", self._named(CONTENT_WORDS)
        if self.style == "semantic":
            tag = self.rng.choice(["article", "article", "main"])
            attr = self._maybe(0.3, str, attr)
        if self.rng.random() < 0.12:
            tag = self.rng.choice(["div", "section"])
            attr = ""
        continuation = f"{self._clutter('advert')}<{tag}{attr}{_CONTENT}>{self._several(2, 6, self._block)}</{tag}>"
        return f"<{tag}{attr}{_CONTENT}>{title}{body}</{tag}>{self._maybe(0.1, str, continuation)}"

    def _loose_article(self) -> str:
        title = self._maybe(0.7, lambda: f"<h1{_CONTENT}>{self._words(1, 12)}</h1>")
        tags = self.rng.choices(
            [self.paragraph, "h2", "pre"], [8, 1, 1], k=self.rng.randint(1, 9)
        )
        return title + "".join(
            f"<{tag}{_CONTENT}>{self._prose()}</{tag}>" for tag in tags
        )

    def _wrapped(self, inner_html: str, names: str) -> str:
        return (
            f"<div{self._named(names)}>{inner_html}</div>"
            if self.rng.random() < 0.4
            else inner_html
        )

    def _bare_page(self) -> str:
        tag = self.rng.choice(["body", "body", "div", "section"])
        menu, footer = (
            self._maybe(0.3 * (tag == "body"), self._clutter, kind)
            for kind in ("menu", "footer")
        )
        return f"<{tag}{_CONTENT}>{menu}{self._prose()}{self._maybe(0.3, self._block)}{footer}</{tag}>"

    def _table_page(self) -> str:
        menu, sidebar, footer = (
            f"<td>{self._filling(kind)}</td>" for kind in ("menu", "sidebar", "footer")
        )
        title = self.rng.choice(["<h1>{}</h1>", "<b>{}</b>", ""]).format(
            self._words(1, 9)
        )
        article = f"<td{_CONTENT}>{title}{self._several(2, 8, self._block)}</td>"
        return f"<table><tr>{menu}{article}{self._maybe(0.3, str, sidebar)}</tr><tr>{footer}</tr></table>"

    def page(self) -> str:
        if self.style == "nameless" and self.rng.random() < 0.2:
            return self._table_page()
        if self.style != "nameless" and self.rng.random() < 0.1:
            return self._bare_page()
        density = self.rng.choice([0, 0.3, 0.6, 0.6, 0.9, 0.9])

        def make_clutter(kinds: str) -> str:
            return "".join(
                self._maybe(density, self._clutter, kind) for kind in kinds.split()
            )

        article = self.rng.choices(
            [self._article, self._loose_article, str], [16, 3, self.style != "nameless"]
        )
        main = (
            self._maybe(0.2, make_clutter, "menu advert")
            + article[0]()
            + self._maybe(0.7, make_clutter, "comments form")
        )
        if self.style == "semantic" and "<main" not in main and self.rng.random() < 0.4:
            main = f"<main>{main}</main>"
        columns = [self._wrapped(main, "column main content"), make_clutter("sidebar")]
        self.rng.shuffle(columns)
        if self.style != "semantic" and self.rng.random() < 0.15:
            columns = [
                f"<table><tr><td>{columns[0]}</td><td>{columns[1]}</td></tr></table>"
            ]
        top = (
            self._maybe(0.5, make_clutter, "notice")
            + make_clutter("header menu")
            + self._maybe(0.6, make_clutter, "advert")
        )
        centre = self._wrapped(
            "".join(columns), "row container content has-sidebar content-sidebar-wrap"
        )
        html = self._wrapped(
            top
            + centre
            + make_clutter("footer")
            + self._maybe(0.3, make_clutter, "notice"),
            "page wrapper",
        )
        return (
            f"<form>{html}</form>"
            if self.rng.random() < 0.04 and "<h1" in main
            else html
        )


def labelled_page(seed: int) -> str:
    return _SyntheticSite(seed).page()


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 1_000, first_seed: int = 0
) -> DataFrame:
    """Return a DataFrame of synthetic labelled pages in an ``html`` column."""

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"html": list(map(labelled_page, batch["id"].to_pylist()))}
            )

    seeds = spark.range(
        first_seed, first_seed + n_pages, numPartitions=n_pages // 250 + 1
    )
    return seeds.mapInArrow(generate, "html string")
