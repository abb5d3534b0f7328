"""Tests for leaf block parsing, the BiLSTM and main text extraction, using synthetic pages."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from separatrix.llm import BlockLabeller, jobs
from separatrix.llm.extraction.blocks import leaf_blocks
from separatrix.llm.extraction.lessons import infer_weak_labels
from separatrix.llm.extraction.lstm import BiLSTM
from tests.compare import assert_rows_equal
from tests.frames import column, frame
from tests.llm.texts import make_text

MENU_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))

SEMANTIC_LAYOUT = (
    "<nav><ul>{menu}</ul></nav><article>{article}</article><footer>{noise}</footer>"
)
CLUTTERED_LAYOUT = """<body class="has-sidebar"><form><header><h1>Site</h1><ul>{menu}</ul></header>
    <div id="cookieBanner"><p>{noise}<button>OK</button></div><main><article class="tag-ads">
    <div class="ad-slot">{noise}</div>{article}<form><label>Mail</label><p>{noise}</form>
    <section class="comments"><h2>Readers</h2><article><p>{noise}</article></section></article>
    <aside><p>{noise}</aside></main><div>{noise}</div></form>"""
NON_SEMANTIC_LAYOUT = (
    "<div><ul>{menu}</ul></div><div><div>{article}</div></div><div><p>Terms apply</div>"
)

# Wrapper names and teasers that would cause a rule-based extractor to drop the article.
MISLEADING_LAYOUTS = [
    '<article class="post comments-open">{article}</article><footer>{noise}</footer>',
    '<div class="content-sidebar-wrap"><article>{article}</article><aside>{noise}</aside></div>',
    "<form><nav>{menu}</nav><article>{article}</article><footer>{noise}</footer></form>",
    '<form><ul>{menu}</ul><div id="content">{article}</div></form>',
    "<nav>{menu}</nav><main>{article}</main><article><h2>Next</h2><p>{noise}</p></article>",
    "<article><p>{noise}</p></article><main>{article}</main>",
]

# DOM structures and names that do not appear in any training page.
HELD_OUT_LAYOUTS = [
    '<table><tr><td class="leftMenu"><ul>{menu}</ul><td class="story ads-free">{article}</table>',
    '<div class="site menu-closed"><site-nav>{menu}</site-nav><section>{article}</section></div>',
    '<div id="top-banner">{noise}</div><div role=main class="layout-sidebar-left">{article}</div>',
    """<div class="grid"><div class="rail widget-zone"><p>{noise}</div><div class="blog-post">
    {article}<p class="shareThis">{noise}</p></div><ol id="user-replies"><li>{noise}</ol></div>""",
]


def make_page(layout, seed, n_paragraphs=6):
    """Return the HTML of a synthetic page and its expected main text."""
    blocks = [
        " ".join(make_text(seed + n, 6 + 40 * bool(n)).split())
        for n in range(n_paragraphs + 1)
    ]
    article = (
        f"<h1>{blocks[0]}</h1>"
        + "".join(f"<p>{block}" for block in blocks[1:])
        + "</p>"
    )
    return layout.format(
        menu=MENU_HTML, article=article, noise=make_text(-seed, 12)
    ), "\n\n".join(blocks)


def make_pages_df(spark, htmls):
    return frame(spark, "page_id long, html string", list(enumerate(htmls)))


@pytest.fixture(scope="module")
def labeller(spark):
    return BlockLabeller.fit(
        make_pages_df(
            spark, [make_page(SEMANTIC_LAYOUT, 20 * n, n % 12)[0] for n in range(60)]
        )
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a <b>bo</b>ld\n\tword<br>next<p>two", ["a bold word next", "two"]),
        ("&lt;p&gt; &amp;amp; &#233;&nbsp;x AT&T", ["<p> &amp; é x AT&T"]),
        (
            '<title>t</title>a<script>"</p>"</script><!-- <p>c --><style>s</style>b',
            ["ab"],
        ),
        (
            '<p title="a>b">1 < 2<span hidden>x</span><div style="display: none">y</div>',
            ["1 < 2"],
        ),
        (
            "<![bogus x]><table><tr><td>a<td>b</table></i></div>c<hr>d<a href='cut",
            list("abcd"),
        ),
        (
            '<p>The <span class="share-price">price of 12</span> rose.',
            ["The price of 12 rose."],
        ),
        (
            "<p>A <acronym>NATO</acronym> <x-y>jet</x-y><b><p>it</b> flew",
            ["A NATO jet", "it flew"],
        ),
        ("<div>" * 20_000 + "deep", ["deep"]),
        ("text<script>never closed", ["text"]),
    ],
    ids=[
        "inline",
        "references",
        "unseen",
        "hidden",
        "broken",
        "span",
        "rare",
        "deep",
        "open script",
    ],
)
def test_leaf_blocks(markup, blocks):
    assert [block.text for block in leaf_blocks(markup)] == blocks


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLSTM(
        *(10 * w.astype(float) for w in vars(BiLSTM.random(3, 2, rng)).values())
    )
    x = rng.normal(size=(9, 3))
    lengths = np.array([2, 0, 4, 1, 2])
    y = rng.random(9) < 0.5

    def compute_loss():
        p = network.probabilities(x, lengths)
        return -np.log(np.where(y, p, 1 - p)).mean()

    for weights, gradient in zip(
        vars(network).values(), network.gradients(x, lengths, y)
    ):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_forward_pass_matches_reference_lstm():
    rng = np.random.default_rng(1)
    network = BiLSTM(
        *(10 * w.astype(float) for w in vars(BiLSTM.random(3, 2, rng)).values())
    )
    x = rng.normal(size=(10, 3))
    lengths = np.array([3, 0, 6, 1])

    def sigmoid(value):
        return 1 / (1 + np.exp(-value))

    def run_lstm(rows, direction):
        hidden = cell = np.zeros(2)
        for row in rows:
            gates = (
                row @ network.inputs[direction] + hidden @ network.recurrent[direction]
            )
            gates += network.bias[direction, 0]
            input_gate, forget_gate, output_gate, candidate = gates.reshape(4, 2)
            cell = sigmoid(forget_gate) * cell + sigmoid(input_gate) * np.tanh(
                candidate
            )
            hidden = sigmoid(output_gate) * np.tanh(cell)
            yield hidden @ network.output[direction, :, 0]

    pages = np.split(x, lengths.cumsum()[:-1])
    logits = [
        np.add([*run_lstm(rows, 0)], [*run_lstm(rows[::-1], 1)][::-1]) for rows in pages
    ]
    expected = sigmoid(np.concatenate(logits) + network.offset)
    assert network.probabilities(x, lengths) == pytest.approx(expected)


def test_context_is_bidirectional_and_isolated_per_page():
    rng = np.random.default_rng(0)
    network = BiLSTM.random(3, 4, rng)
    x = rng.normal(size=(8, 3))
    lengths = np.array([3, 5])
    baseline = network.probabilities(x, lengths)
    x[5] += 1
    assert (
        list(network.probabilities(x, lengths) != baseline) == [False] * 3 + [True] * 5
    )


@pytest.mark.parametrize(
    "layout",
    [SEMANTIC_LAYOUT, CLUTTERED_LAYOUT, NON_SEMANTIC_LAYOUT],
    ids=["plain", "cluttered", "bare"],
)
def test_extracts_articles_from_seen_and_unseen_layouts(spark, labeller, layout):
    htmls, texts = zip(
        *(make_page(layout, 5000 + 20 * n, 2 + n % 9) for n in range(40))
    )
    extracted = column(labeller.extract(make_pages_df(spark, htmls)), "text", "page_id")
    assert np.mean(np.array(extracted) == np.array(texts)) >= (
        0.9 if layout is NON_SEMANTIC_LAYOUT else 1
    )


def compute_extraction_accuracy(labeller, layout):
    htmls, texts = zip(
        *(make_page(layout, 7000 + 20 * n, 2 + n % 9) for n in range(30))
    )
    return np.mean(np.array(labeller.main_texts(pa.array(htmls))) == np.array(texts))


@pytest.mark.parametrize(
    "layout", MISLEADING_LAYOUTS, ids=range(len(MISLEADING_LAYOUTS))
)
def test_extracts_article_despite_misleading_wrappers_and_teasers(labeller, layout):
    assert compute_extraction_accuracy(labeller, layout) == 1


def test_keeps_section_whose_topic_id_resembles_boilerplate(labeller):
    section = '<section id="social-policy"><h2>Social policy</h2><p>It has changed a lot.</section>'
    markup, text = make_page(
        SEMANTIC_LAYOUT.replace("</article>", section + "</article>"), 1
    )
    expected = f"{text}\n\nSocial policy\n\nIt has changed a lot."
    assert labeller.main_texts(pa.array([markup])).to_pylist() == [expected]


def test_network_generalizes_to_layouts_without_weak_labels(labeller):
    assert all(
        infer_weak_labels(leaf_blocks(make_page(layout, 1)[0])) is None
        for layout in HELD_OUT_LAYOUTS
    )
    assert (
        np.mean(
            [
                compute_extraction_accuracy(labeller, layout)
                for layout in HELD_OUT_LAYOUTS
            ]
        )
        > 0.9
    )


def test_handles_null_empty_duplicate_and_very_long_pages(spark, labeller):
    long_html, text = make_page(CLUTTERED_LAYOUT, 1, 3000)
    pages = make_pages_df(
        spark, [None, "", f"<nav>{MENU_HTML}</nav>", long_html, long_html]
    )
    pages = pages.selectExpr("*", "1 AS text")
    assert column(labeller.extract(pages), "text", "page_id") == [
        "",
        "",
        "",
        text,
        text,
    ]


def test_labeller_fitted_on_empty_input_falls_back_to_markup(spark):
    labeller, (markup, text) = BlockLabeller.fit(make_pages_df(spark, [])), make_page(
        SEMANTIC_LAYOUT, 1
    )
    assert labeller.extract(make_pages_df(spark, [])).collect() == []
    assert labeller.extract(make_pages_df(spark, [markup])).first().text == text


def test_job_extracts_article_from_every_page(spark, small_tables):
    def extract_article(markup):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        blocks = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in blocks if words)

    pages = small_tables.pandas("pages")
    expected = pages[["page_id", "url"]].assign(text=pages.html.map(extract_article))
    expected["n_chars"] = expected.text.map(len)
    assert_rows_equal(jobs.page_texts(spark, small_tables.dir), expected)
