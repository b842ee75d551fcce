import html
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freguesia.llm import page_examples, queries
from freguesia.llm.dom import Forest
from freguesia.llm.html_extraction import (
    CONTENT,
    MainTextExtractor,
    extract_texts,
    labels_to_states,
)
from freguesia.llm.tree_model import TreeModel, Trees
from freguesia.runtime import create_small_df
from tests.llm.samples import (
    read_column,
    generate_text,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

STORY = generate_text(1, 60)
MORE = generate_text(2, 40)
TALK = generate_text(3, 200)


@pytest.fixture(scope="module")
def extractor(spark) -> MainTextExtractor:
    return MainTextExtractor.standard(spark)


def extract_all_text(page: str) -> str:
    forest = Forest([page])
    return extract_texts(
        forest, Trees(forest.parents, forest.depths), np.ones(len(forest.tags), bool)
    )[0]


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parents = [0, 0, 1, 1, 0, 5, 5]
    model = TreeModel(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)))
    features = rng.integers(0, 5, (7, 2))
    edges = rng.integers(0, 2, 7)
    expected = np.zeros((7, 3))
    for states in itertools.product(range(3), repeat=7):
        score = sum(
            model.node_weights[features[n], state].sum()
            for n, state in enumerate(states)
        )
        score += sum(
            model.edge_weights[edges[n], states[p], states[n]]
            for n, p in enumerate(parents)
            if p != n
        )
        expected[range(7), states] += np.exp(score)
    node_marginals, _ = model.marginals(
        Trees(parents, [0, 1, 2, 2, 1, 0, 1]), features, edges
    )
    assert node_marginals == pytest.approx(
        expected / expected.sum(axis=1, keepdims=True)
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>un<b>bro</b>ken \n\t text<br>goes on<P>next",
            "unbroken text goes on\n\nnext",
        ),
        (
            "a &amp; b &lt;p&gt; &#233;&#x1F642; &amp;amp; &nonsense; 1 < 2",
            "a & b <p> é🙂 &amp; &nonsense; 1 < 2",
        ),
        (
            '<title>t</title><script>"</p><p>"</script><style>p{}</style><!-- <p>x -->y<!-->z',
            "yz",
        ),
        (
            '<a title="a > b" href=/x?y=1>link</a> <span class="a">one</span> <i id=b>two</i>',
            "link one two",
        ),
        (
            "<ul><li>a<li>b</ul>c<hr>d<table><tr><td>e<td>f</table></div></span>g",
            "\n\n".join("abcdefg"),
        ),
        ("kept<script>never closed", "kept"),
        (f"&#{'9' * 5000};", "�"),
    ],
    ids=range(7),
)
def test_converts_html_to_text_blocks(page, text):
    assert extract_all_text(page) == text


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *'<>/"= &!x',
                "<p",
                "<div>",
                "</div>",
                "<a>",
                "<li>",
                "--",
                "<svg",
                "</body>",
            ]
        )
    )
)
def test_handles_malformed_html(extractor, fragments):
    assert len(extractor.main_texts(to_string_array("".join(fragments), "<p>x"))) == 2


@pytest.mark.parametrize(
    "page",
    [
        f"""<header><h1>Site</h1><nav><a href=/>Home</a></nav></header><main><article><header><h1>Title</h1></header>
        <p>{STORY}</p><div class="ad">Buy now</div><aside>{MORE}</aside><p>{MORE}</p><form><p>Join</p></form>
        </article><section id="comments"><h2>Comments</h2><article><p>{TALK}</p></article></section></main>
        <div class="cookie-notice">{STORY}</div><footer>Imprint</footer>""",
        f"""<body class="has-sidebar"><div id="menu"><a href=/>Home</a></div><div class="layout with-sidebar">
        <div class="postBody"><h1>Title</h1><p>{STORY}</p><p style="display: none">Hidden</p><p>{MORE}</p></div>
        <div class="sidebar"><p>{STORY}</p></div></div><ol class="commentlist"><li>{TALK}</ol>""",
        f"""<div class="a1"><a href=/>Home</a> <a href=/>About</a></div><div class="b2"><h1>Title</h1><p>{STORY}
        <p>{MORE}</div><div class="c3">All rights reserved</div>""",
        f"""<table><tr><td><a href=/>Home</a><br><a href=/>About</a><td><b>Title</b><p>{STORY}<p>{MORE}
        <tr><td>2020 <a href=/>Imprint</a></table>""",
        f"<h1>Title</h1><p>{STORY}</p><p>{MORE}</p>",
    ],
    ids=["semantic", "named", "nameless", "table", "fragment"],
)
def test_extracts_main_text_from_handwritten_layouts(extractor, page):
    assert extractor.main_texts(to_string_array(page)).to_pylist() == [
        f"Title\n\n{STORY}\n\n{MORE}"
    ]


def test_accuracy_on_held_out_pages(extractor):
    pages = list(map(page_examples.labelled_page, range(1_000_000, 1_000_400)))
    forest = Forest(pages)
    trees = Trees(forest.parents, forest.depths)
    ground_truth = extract_texts(
        forest, trees, labels_to_states(forest, trees) == CONTENT
    )
    extracted = extractor.main_texts(
        to_string_array(*(re.sub(r' data-label="\w+"', "", page) for page in pages))
    )
    assert (
        np.mean(
            [
                text == expected
                for text, expected in zip(extracted.to_pylist(), ground_truth)
            ]
        )
        > 0.85
    )


def test_extracts_exact_article_text_from_crawled_pages(spark, medium):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    ids, urls, pages = (
        read_column(medium, "pages", name) for name in ("page_id", "url", "html")
    )
    texts = list(map(extract_article, pages))
    assert_same_rows(
        queries.main_texts(spark, medium), zip(ids, urls, texts, map(len, texts))
    )


def test_handles_edge_case_pages(spark, extractor):
    cases = [
        (None, ""),
        ("", ""),
        ("plain words", "plain words"),
        ("plain words", "plain words"),
        (
            "<nav><a href=/>Home</a></nav><article></article><footer>Imprint</footer>",
            "",
        ),
        (f"<article>{'<div>' * 3000}{STORY}", STORY),
        (f"<article>{f'<p>{STORY}' * 3000}", "\n\n".join([STORY] * 3000)),
        (f"<article>{'<p>word' * 3000}", "\n\n".join(["word"] * 3000)),
        (f"<div>{f'<div>{MORE}</div>' * 3000}", "\n\n".join([MORE] * 3000)),
        (f"<article><p>{STORY}</article><div id=comments>{f'<p>{MORE}' * 3000}", STORY),
    ]
    pages = with_conflicting_columns(
        create_small_df(spark, cases, "html string, text string")
    )
    assert_same_rows(extractor.extract(pages).select("html", "text"), cases)
    assert extractor.extract(pages.limit(0)).collect() == []
