"""Tests for HTML parsing, message passing on trees and model-based main text extraction."""

import random
from itertools import product

import numpy as np
import pytest

from tablework.llm.extraction.dom import parse
from tablework.llm.extraction.features import group_nodes_by_depth
from tablework.llm.extraction.main_text import extract_main_text, train_extraction_model
from tablework.llm.extraction.tree_model import Trees, content_marginals, sum_product
from tests.llm.corpus import generate_text
from tests.support import collect_dicts, collect_tuples

LABELLED_PAGE_SCHEMA = "html string, main_text string"


def make_labelled_page(number: int) -> tuple[str, str]:
    """Generate a page's HTML and its expected main text.

    Even-numbered pages use plain divs instead of semantic markup. Short blocks appear inside and outside the article.
    """
    rng = random.Random(number)

    def make_sentence(min_words: int, max_words: int) -> str:
        return (
            f"{generate_text(rng.getrandbits(40), rng.randint(min_words, max_words))}."
        )

    def make_section(tag: str, inner_html: str) -> str:
        tag = tag if number % 2 else "div"
        return f"<{tag}>{inner_html}</{tag.split()[0]}>"

    blocks = [
        make_sentence(3, 6),
        make_sentence(40, 90),
        make_sentence(3, 6),
        make_sentence(30, 60),
        make_sentence(3, 6),
    ]
    article = make_section(
        "article",
        f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:]),
    )
    menu = make_section(
        "nav", "".join(f"<li><a href='/'>{make_sentence(1, 2)}</a>" for _ in range(4))
    )
    boilerplate = [
        make_section(tag, f"<p>{make_sentence(3, 12)}</p>")
        for tag in ("aside", "footer", "div class=comments", "div id=ad")
    ]
    return "".join(rng.sample([article, menu, *boilerplate], 6)), "\n\n".join(blocks)


@pytest.fixture(scope="module")
def model(frame):
    return train_extraction_model(
        frame(
            [*map(make_labelled_page, range(100)), (None, "x"), ("x", None)],
            LABELLED_PAGE_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p> one\n <b>t</b>wo<br>three&nbsp;&amp;lt; &#x1F600;<P>four",
            ["one two three &lt; 😀", "four"],
        ),
        (
            "a<script>x = '</p>'</script><style>p {}</STYLE><!-- <p>c --><title>t</title>b",
            ["ab"],
        ),
        (
            "<div title='a > b'>1 < 2<p>inner</p>tail</div></div></span>end",
            ["1 < 2", "inner", "tail", "end"],
        ),
        (
            "<p hidden>a<p style='display: none'>b<p>c<svg><text>d</text></svg><svg/>e<script>open",
            ["ce"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<li>e</ul><a href='cut",
            ["a", "b", "c", "d", "e"],
        ),
        pytest.param(
            f"&#{'0' * 5_000}65;&#{'9' * 5_000};", ["A\ufffd"], id="endless references"
        ),
    ],
)
def test_parse_extracts_text_blocks(html, blocks):
    assert [node.text for node in parse(html) if node.text] == blocks


def test_unclosed_elements_become_siblings():
    nodes = parse("<article><p><b>a<p>b</article><footer>c")
    assert [nodes[node.parent].tag for node in nodes[1:] if not node.text] == [
        "#root",
        "article",
        "article",
        "#root",
    ]


def test_message_passing_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parent = np.array([-1, 0, 0, 2, 3, 2, -1, 6, -1])
    trees = Trees(
        parent, group_nodes_by_depth(parent), rng.integers(6, size=(len(parent), 2))
    )
    weights = rng.normal(size=(6, 3))
    log_potentials = np.column_stack(
        [np.zeros(len(parent)), weights[trees.features].sum(axis=1)]
    )
    states = np.array([(*state, 0) for state in product([0, 1], repeat=len(parent))])
    unnormalized_probs = np.exp(
        log_potentials[
            np.arange(len(parent)), 2 * states[:, parent] + states[:, :-1]
        ].sum(axis=1)
    )
    assert sum_product(trees, weights)[1] == pytest.approx(
        np.log(unnormalized_probs.sum())
    )
    assert content_marginals(trees, weights) == pytest.approx(
        unnormalized_probs @ states[:, :-1] / unnormalized_probs.sum()
    )


def test_held_out_pages_meet_exact_match_threshold(frame, model):
    rows = collect_dicts(
        extract_main_text(
            frame(map(make_labelled_page, range(100, 300)), LABELLED_PAGE_SCHEMA), model
        )
    )
    assert np.mean([row["text"] == row["main_text"] for row in rows]) >= 0.98


def test_extraction_handles_edge_cases(frame, model):
    blocks = [f"{generate_text(seed, 50)}." for seed in range(5_000)]
    long_page = f"<article><h1>😀</h1><p>{'<p>'.join(blocks)}"
    pages = [
        (1, None),
        (2, ""),
        (3, "<div>" * 5_000),
        (None, long_page),
        (None, long_page),
    ]
    extracted_df = extract_main_text(
        frame([(*page, 7) for page in pages], "page_id int, html string, text int"),
        model,
    )
    text = "\n\n".join(["😀", *blocks])
    assert collect_tuples(extracted_df.drop("html")) == [
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        *[(None, text, len(text))] * 2,
    ]
    assert (
        collect_tuples(extract_main_text(frame([], LABELLED_PAGE_SCHEMA), model)) == []
    )
    with pytest.raises(ValueError, match="no labelled pages"):
        train_extraction_model(frame([], LABELLED_PAGE_SCHEMA))
