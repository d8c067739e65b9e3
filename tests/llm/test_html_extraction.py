"""Tests for DOM parsing, belief propagation and main text extraction. All pages are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest

from scorelake.llm.dom import HINTS, parse_html
from scorelake.llm.html_extraction import (
    extract_pages,
    label_by_markup,
    train_extraction_model,
)
from scorelake.llm.tree_model import Trees
from tests.llm.corpus import to_sorted_tuples, generate_prose, with_clashing_columns
from tests.support import create_df


def generate_html_page(seed: int, wrapper_tag: str = "article") -> tuple[str, str]:
    rng = Random(seed)
    title = generate_prose(-seed, 5)
    lines = generate_prose(seed, rng.randint(30, 200)).split("\n")
    comments = "".join(
        f"<div><p>{generate_prose(seed + i, 60)}</p></div>" for i in range(1, seed % 4)
    )
    html = f"""<nav><a href=/>Home</a> <a href=/a>About</a></nav><div class=ad>{generate_prose(1, 9)}</div>
        <{wrapper_tag}><h1>{title}</h1><p>{"<p>".join(lines)}</{wrapper_tag}>
        <section id="readerComments">{comments}</section><footer>&copy; {generate_prose(2, 8)}</footer>"""
    return html, "\n".join([title, *lines])


def pages(spark, sources):
    rows = [(page_id, None, html) for page_id, html in sources]
    return with_clashing_columns(
        create_df(spark, "page_id long, url string, html string", *rows)
    )


@pytest.fixture(scope="module")
def model(spark):
    auto_labelled_df = label_by_markup(
        pages(spark, [(i, generate_html_page(i)[0]) for i in range(40)])
    )
    manual_labels = [generate_html_page(i, "div") for i in range(40, 80)] + [
        (None, "a"),
        ("a", None),
        ("", ""),
    ]
    return train_extraction_model(
        auto_labelled_df.union(
            create_df(spark, "html string, text string", *manual_labels)
        )
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p><b>bo</b>ld\n\t one<p>&lt;two&gt; &amp;amp; &#233;",
            ["bold one", "<two> &amp; é"],
        ),
        (
            "<title>t</title><script>a='</p>'</script><STYLE>p{}</STYLE><!-- <p>c -->x",
            ["x"],
        ),
        (
            "<div>a<p>b</p>c<br>d<br> <br>e</div></span></div>f",
            ["a", "b", "c d", "e", "f"],
        ),
        (
            "<p title='a > b'>1 < 2<span hidden>no</span><button>no</button>!",
            ["1 < 2!"],
        ),
        ("<div style='display: none'><p>no</div><svg/>yes<!-- cut off", ["yes"]),
        (
            "<ul><li>a<li><p>b<li>c</ul><table><tr><td>d<td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        (
            "<p>a</p><span class=ad>b</span>c<p>d <span class=ad>e</span>",
            ["a", "b", "c", "d e"],
        ),
        ("<pre><span class=comment># a</span> b</pre>", ["# a b"]),
        pytest.param("x" + "<a " * 50_000, ["x"], id="endless tag"),
        pytest.param("&#" + "1" * 5000 + "; x", ["\ufffd x"], id="endless entity"),
    ],
)
def test_lenient_parser_extracts_text_blocks(html, blocks):
    assert [node.text for node in parse_html(html) if node.text] == blocks


@pytest.mark.parametrize(
    ("names", "hints"),
    [
        ("commentlist", {"comment"}),
        ("mainmenu", {"content", "menu"}),
        ("download reader commentary address", set()),
        ("post category-social tag-search", {"story"}),
        ("content has-sidebar layout-with-ads comments-enabled", {"content"}),
    ],
)
def test_derives_element_hints_from_class_names(names, hints):
    _, node = parse_html(f"<div class='{names}'>a</div>")
    assert {hint for bit, hint in enumerate(HINTS) if node.hints >> bit & 1} == hints


def test_missing_end_tags_do_not_increase_tree_depth():
    nodes = parse_html("<ul><li><b>a<li><p>b<li>c</ul><p>d<p>e")
    assert [node.depth for node in nodes] == [0, 1, 2, 2, 3, 2, 1, 1]


def test_sum_product_matches_brute_force():
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(0).normal(size=(3, 3, 7)) * 2
    expected = np.zeros_like(potentials)
    total_weight = 0
    for states in map(np.array, product(range(3), repeat=7)):
        indices = np.where(depths > 0, states[parents], 0), states, np.arange(7)
        weight = np.exp(potentials[indices].sum())
        expected[indices] += weight
        total_weight += weight
    marginals, log_partition = Trees(parents, depths).sum_product(potentials)
    assert marginals == pytest.approx(expected / total_weight)
    assert log_partition == pytest.approx(np.log(total_weight))


def test_label_by_markup_requires_exactly_one_article(spark):
    html, text = generate_html_page(3)
    sources = [
        html,
        generate_html_page(3, "div")[0],
        "<article>a</article><article>b</article>",
        None,
    ]
    assert to_sorted_tuples(label_by_markup(pages(spark, enumerate(sources)))) == [
        (html, text)
    ]


def test_extracts_exact_article_text_from_unseen_pages(spark, model):
    pages_by_id = {
        i: generate_html_page(i, ("div", "article")[i % 2]) for i in range(100, 160)
    }
    unseen_df = pages(spark, [(i, html) for i, (html, _) in pages_by_id.items()])
    results = extract_pages(unseen_df, model).collect()
    assert {row.page_id: row.text for row in results} == {
        i: text for i, (_, text) in pages_by_id.items()
    }
    for row in results:
        assert (
            sum(marginal >= 0.5 for marginal in row.marginals)
            == row.text.count("\n") + 1
        )


def test_handles_edge_case_pages(spark, model):
    lines = generate_prose(5, 60_000).split("\n")
    long_html = (
        f"<nav><a href=/>Home</a></nav><article><h1>{'<p>'.join(lines)}</article>"
    )
    sources = [(1, None), (1, None), (None, ""), (2, "<div>" * 3000), (3, long_html)]
    result_df = extract_pages(pages(spark, sources), model).select("page_id", "text")
    assert to_sorted_tuples(result_df) == [
        (1, ""),
        (1, ""),
        (2, ""),
        (3, "\n".join(lines)),
        (None, ""),
    ]


def test_untrained_model_keeps_all_blocks(spark):
    untrained_model = train_extraction_model(label_by_markup(pages(spark, [])))
    assert extract_pages(pages(spark, []), untrained_model).count() == 0
    assert (
        extract_pages(pages(spark, [(1, "<nav>a</nav><p>b")]), untrained_model)
        .first()
        .text
        == "a\nb"
    )
