"""The HTML pages in these tests are synthetic."""

import html
import re
import time
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm.corpus import read_table
from rosterlake.llm.main_text import Weights, extract_text, fit_weights, main_text
from rosterlake.llm.min_cut import source_side
from rosterlake.llm.queries import page_main_texts
from tests.llm.support import read_table_rows, random_text, with_clashes
from tests.support import frame, collect_sorted_rows

ONE, TWO, OTHER = (f"{random_text(seed, 60)}." for seed in range(3))
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Yes</p><p>{TWO}</p>"
ARTICLE = f"Title {ONE} Yes {TWO}"
LINKS = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(6))
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{OTHER}</p></header><nav><ul>{LINKS}</ul></nav><main>
        <article>{BODY}<footer>Filed</footer></article><aside><p>{OTHER}</p></aside></main>""",
    "class names": f"""<div id="cookieBar">{OTHER}</div><div class="post">{BODY}</div>
        <div class="comment-list"><p>{OTHER * 9}</p></div><div class="site-footer">{OTHER}</div>""",
    "no hints": f"""<div><ul>{LINKS}</ul></div><div>We use cookies. Accept them.</div>
        <div>{BODY}</div><div><p>{OTHER}</p></div><div>© 2024 Someone</div>""",
    "tables": f"<table><tr><td><ul>{LINKS}</ul><td>{BODY}<tr><td>Imprint and contact</table>",
    "advert inside": f"""<article><header><h1>Title</h1></header><p>{ONE}
        <div class=ad-slot>{OTHER}</div><p>Yes<form><label>Your mail</label></form>
        <p>{TWO}</article>""",
    "nested comments": f"<article>{BODY}<section><article><p>{OTHER * 9}</article></section>",
    "unmarked comments": f"""<div>{BODY}</div><div><h3>3 replies</h3>
        {f'<div><b>Someone</b><p>{OTHER}</p></div>' * 3}</div>""",
    "comments under a heading": f"<article>{BODY}<h2>Kommentare (2)</h2><p>{OTHER}<h3>Al</h3><p>x",
    "comments inside main": f"<main><div>{BODY}</div><div><p>{OTHER * 3}</p></div></main>",
    "flat body": f"<body><div class=a>{OTHER}</div>{BODY}<div class=b><p>{OTHER}</p></div></body>",
    "post with a header": f"""<header>Site</header><div class=post><header><h1>Title</h1></header>
        <div class=x><p>{ONE}<p>Yes</div><div class=y>{OTHER}</div><div class=x><p>{TWO}</div>""",
    "sections": f"<main><section><h1>Title</h1><p>{ONE}</section><section><h2>Yes</h2><p>{TWO}",
    "teasers": f"<article><p>{OTHER}</p></article><article>{BODY}</article>",
    "wrappers": f"""<body class="sidebar"><form><div class="content-sidebar-wrap"><div>{BODY}</div>
        <div class="sidebar">{OTHER}</div></div></form></body>""",
    "headline apart": f"""<div><h1>Title</h1><div><p>{ONE}</p><p>Yes</p><p>{TWO}</p></div></div>
        <div>More from us</div>""",
    "divs as paragraphs": f"""<div><h1>Title</h1><div>{ONE}</div><div>Yes</div>
        <div>{TWO}</div></div><div><ul>{LINKS}</ul></div>""",
    "link list inside": f"<main>{BODY}<ul>{LINKS}</ul></main>",
    "unseen": f"""<title>x</title><article><script>a="</p><p>x"</script><style>p{{}}</style>{BODY}
        <!-- <p>x</p> --><p hidden>x<div style="display: none">x</div><svg><text>x</text></svg>""",
}


@pytest.fixture(scope="module")
def fitted(spark, sample_dir):
    return fit_weights(read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout, fitted):
    assert (
        extract_text(LAYOUTS[layout])
        == extract_text(LAYOUTS[layout], fitted)
        == ARTICLE
    )


def test_weights_fitted_on_article_tags_generalize_to_untagged_pages(spark):
    def make_page(tag, seed):
        return f"<{tag}>{BODY}<ul>{LINKS}</ul></{tag}><div><p>{random_text(seed, 20)}.</p></div>"

    training_pages = [None, "", *(make_page("article", seed) for seed in range(100))]
    weights = fit_weights(
        with_clashes(frame(spark, "html string", zip(training_pages * 2)))
    )
    link_text = " ".join(f"Section {number}" for number in range(6))
    assert extract_text(make_page("div", 999)) == ARTICLE
    assert extract_text(make_page("div", 999), weights) == f"{ARTICLE} {link_text}"
    assert (
        fit_weights(frame(spark, "html string", [(make_page("div", 1),)])) == Weights()
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "a&amp;lt; &#233;&eacute;&#x1F600; &lt;p&gt; &unknown;",
            "a&lt; éé😀 <p> &unknown;",
        ),
        ("un<b>bro<i>ken</b></i> line<br>break", "unbroken line break"),
        (" a \n\t b&nbsp;c ", "a b c"),
        ('1 < 2 <img alt="a > b" src=x>and 3 > 2', "1 < 2 and 3 > 2"),
        ("<P>open<p><B>bold<DIV>stray</span></DIV></p>end", "open bold stray end"),
        ("cut off<a href=", "cut off"),
        ("before<script>never closed", "before"),
    ],
)
def test_html_parsing_matches_browser_behavior(markup, text):
    assert extract_text(f"<article>{markup}") == text


def test_neighbor_smoothing_retains_block_rejected_by_classifier():
    page = (
        f'<article><p>{ONE}</p><p><a href="/x">The source</a></p><p>{TWO}</p></article>'
    )
    assert extract_text(page) == f"{ONE} The source {TWO}"
    assert (
        extract_text(page, Weights(adjacent=0, siblings=0, cousins=0)) == f"{ONE} {TWO}"
    )


@given(
    st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_matches_brute_force(node_scores, edges):
    def cost(labels):
        cut_cost = sum(capacity for u, v, capacity in edges if labels[u] != labels[v])
        return cut_cost - sum(
            score
            for score, selected in zip(node_scores, labels, strict=True)
            if selected
        )

    expected = min(
        product([False, True], repeat=7), key=lambda labels: (cost(labels), sum(labels))
    )
    assert tuple(source_side(node_scores, edges)) == expected


TAGS = "p li a b div h1 td tr svg button article main body head br script form".split()
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    *'x <&"',
    "<i hidden>",
]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_malformed_html_yields_normalized_whitespace(page):
    text = extract_text(page)
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece", ["<p>word", "<div>word", "<p><b>word", "<ul><li>word"]
)
def test_long_or_deeply_nested_page_is_fully_extracted_in_linear_time(piece):
    start_time = time.process_time()
    assert extract_text("<article>" + piece * 30_000) == " ".join(["word"] * 30_000)
    assert time.process_time() - start_time < 10


def test_handles_null_empty_and_duplicate_pages(spark):
    pages = [None, "", "<nav>only a menu</nav>", "bare text", "bare text"]
    pages_df = with_clashes(frame(spark, "html string", [(page,) for page in pages]))
    assert (
        collect_sorted_rows(pages_df.select(main_text("html")))
        == [("",)] * 3 + [("bare text",)] * 2
    )


def test_extracted_text_matches_all_sample_articles(spark, sample_dir):
    expected = []
    for page in read_table_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(page_main_texts(spark, sample_dir)) == sorted(expected)
