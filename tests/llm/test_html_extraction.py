"""Tests for HTML parsing, the BiLSTM labeller and main-text extraction on synthetic pages."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from deedwright.llm.block_examples import SyntheticPageGenerator
from deedwright.llm.block_features import encode_pages
from deedwright.llm.html_blocks import parse_page
from deedwright.llm.html_extraction import (
    LabellerConfig,
    extract_main_text,
    predict_main_texts,
    train_labeller,
)
from deedwright.llm.lstm import BiLstm
from deedwright.llm.tables import read_table
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    random_text,
    with_colliding_columns,
)

ARTICLE_TEXTS = [
    random_text(0, 6),
    random_text(1, 70),
    random_text(2, 3),
    random_text(3, 90),
    random_text(4, 40),
]
TITLE = f"<h1>{ARTICLE_TEXTS[0]}</h1>"
BODY = "".join(f"<p>{text}</p>" for text in ARTICLE_TEXTS[1:])
LINKS = "".join(
    f'<li><a href="/{n}">{random_text(n, 2)}</a></li>' for n in range(10, 15)
)
OTHER = random_text(20, 12)
CHAT = f"<p>{random_text(21, 150)}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article><header>{TITLE}</header>{BODY}<footer>{OTHER}</footer></article>
        <section id="comments"><h2>Comments</h2><article>{CHAT}</article><article>{CHAT}</article>
        </section></main><aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>""",
    "named": f"""<div class="cookie-banner">{OTHER}<button>OK</button></div>
        <div id="header">Site</div>
        <div class="mainMenu"><ul>{LINKS}</ul></div><div class="post-content">{TITLE}
        <div class="ad-slot">{OTHER}</div>{BODY}<form><label>Mail</label><input></form></div>
        <div class="comment-list"><div>{CHAT}</div></div><div id="footer">{OTHER}</div>""",
    "wrapped": f"""<form id="page"><div class="has-sidebar">
        <div class="sidebar"><ul>{LINKS}</ul></div>
        <div role="main">{TITLE}{BODY}<p hidden>{OTHER}</p></div></div></form>""",
    "opaque": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{OTHER}</div>
        <div class="x3">{TITLE}{BODY}</div>
        <div class="x4"><ul>{LINKS}</ul></div><div>{OTHER}</div>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{TITLE}{BODY}<tr><td>&copy; {OTHER}</table>""",
    "bare": TITLE + BODY,
    "bare between furniture": f"<nav><ul>{LINKS}</ul></nav>{TITLE}{BODY}<footer>{OTHER}</footer>",
}


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return train_labeller(read_table(spark, data_dir, "pages"))


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(labeller, name):
    source = (
        f"<html><head><title>Site</title></head><body>{LAYOUTS[name]}</body></html>"
    )
    assert (
        predict_main_texts(pa.array([source]), labeller)[0].as_py().split("\n")
        == ARTICLE_TEXTS
    )


def test_held_out_accuracy(labeller):
    generator = SyntheticPageGenerator(
        [random_text(seed, 50) for seed in range(50)], seed=99
    )
    pages, labels = zip(*(generator.example() for _ in range(300)))
    predicted = labeller.predict(*encode_pages(pages)) >= 0.5
    assert (predicted == np.concatenate(labels)).mean() > 0.99


def test_parses_blocks_from_malformed_html():
    source = """<!DOCTYPE html><head><title>no</title><style>p{}</style><body>
        <script>var t = "</p><p>no";</script><!-- <p>no</p> --><P title="a > b">one <b>t</b>wo
        &amp;&nbsp;&#x1F600;<br>three<p>1 < 2 &lt;p&gt;</span></div>
        <ul><li>a<li>b</ul>tail<a href="""
    texts = [block.text for block in parse_page(source).blocks]
    assert texts == ["one two & 😀 three", "1 < 2 <p>", "a", "b", "tail"]


HTML_FRAGMENTS = """
    <p> </p> <div </div> <li> <td> <a href=x> </body> <script> <!-- <![ > ' " & &#x d é
""".split()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, " ", "&#" + "9" * 5000]), max_size=30
    ).map("".join)
)
def test_parses_and_encodes_arbitrary_markup(source):
    page = parse_page(source)
    features, _ = encode_pages([page])
    assert len(features) == len(page.blocks) and np.isfinite(features).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = BiLstm(3, 4, 2, seed=0, dtype=float)
    features = rng.normal(size=(9, 3))
    offsets = np.array([0, 2, 2, 7, 9])
    labels = rng.random(9) < 0.5

    def compute_loss():
        probabilities = model.predict(features, offsets)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in model.gradients(features, offsets, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            model.weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-6
            )


def test_bilstm_learns_labels_that_depend_on_both_sequence_ends():
    endpoints = np.random.default_rng(0).integers(2, size=(256, 2))
    features = np.zeros((256, 9, 2), np.float32)
    features[:, 0, 0], features[:, -1, 1] = endpoints.T
    features = features.reshape(-1, 2)
    offsets = np.arange(257) * 9
    labels = np.repeat(endpoints.all(axis=1), 9)
    model = BiLstm(2, 8, 4, seed=0)
    model.fit(features, offsets, labels, epochs=30, seed=0, rate=0.05)
    assert ((model.predict(features, offsets) >= 0.5) == labels).all()


def test_handles_edge_case_pages(spark, labeller):
    lines = [random_text(n, 1 + n % 40) for n in range(20_000)]
    expected_by_html = {
        None: "",
        "": "",
        f"<nav><ul>{LINKS}</ul></nav>": "",
        "<div>" * 30_000 + f"<article>{TITLE}{BODY}": "\n".join(ARTICLE_TEXTS),
        f"<article><p>{'<p>'.join(lines)}</article><footer>{OTHER}": "\n".join(lines),
    }
    rows = [(None, source, "old") for source in [*expected_by_html, *expected_by_html]]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    actual = extract_main_text(with_colliding_columns(pages), labeller).collect()
    assert len(actual) == len(rows) and all(
        row.text == expected_by_html[row.html] for row in actual
    )
    assert_colliding_columns_preserved(actual)

    empty_corpus_labeller = train_labeller(
        pages.limit(0), LabellerConfig(composed_pages=20, epochs=1)
    )
    assert extract_main_text(pages.limit(0), empty_corpus_labeller).collect() == []
