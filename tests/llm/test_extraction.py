import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citelake.llm import queries
from citelake.llm.extraction import extractor
from citelake.llm.extraction.dom import parse
from citelake.llm.extraction.features import Forest
from citelake.llm.extraction.layouts import generate_synthetic_pages
from tests.llm.corpus import make_documents, table
from tests.support.compare import assert_same_rows

# Synthetic test pages with hand-written layouts.
FIRST_PARAGRAPH = "The council met on Tuesday to discuss the new bridge. Work is due to start in spring, and will take two years."
SECOND_PARAGRAPH = "Residents have asked for a cycle lane. The engineers say that there is room for one, if the budget allows it."
READER_COMMENT = "I have lived here for forty years. Nobody asked me about any of this, and I doubt that it will ever be built."
MENU = '<ul><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/s">Sport</a></ul>'
BODY = f"<h1>New bridge</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</p>"
LAYOUTS = [
    f"<header><h1>The Daily</h1><nav>{MENU}</nav></header><main><article>{BODY}</article>"
    f'<section id="comments"><article><p>{READER_COMMENT * 5}</article></section></main><footer>&copy; The Daily</footer>',
    f'<div class="cookieBanner">We use cookies. {READER_COMMENT}</div><div id="menu">{MENU}</div><div id="content">{BODY}</div>'
    f'<div class="sidebar"><p>{READER_COMMENT}</p></div><div class="user-comment"><p>{READER_COMMENT}</p></div>',
    f'<div class="x1">{MENU}</div><div class="x2">{BODY}</div><div class="x3">All rights reserved. {MENU}</div>',
    f'<article><h1>New bridge</h1><p>{FIRST_PARAGRAPH}<div class="ad">Buy now.</div><aside>{READER_COMMENT}</aside><p>{SECOND_PARAGRAPH}'
    "<form><p>Sign up for more.<button>Go</button></form></article>",
    f'<div class="layout with-sidebar"><article>{BODY}</article><aside><p>{READER_COMMENT}</p></aside></div>',
    f"<table><tr><td>{MENU}<td>{BODY}</table>",
    f'<form id="page"><nav>{MENU}</nav><div class="post">{BODY}</div></form>',
    f"<nav>{MENU}</nav><article>{BODY}</article><div><p>{READER_COMMENT}</p><p>{READER_COMMENT}</p></div>",
]


@pytest.fixture(scope="module")
def model():
    return extractor.fit_extractor()


@pytest.mark.parametrize("page", LAYOUTS, ids=range(len(LAYOUTS)))
def test_extracts_main_text_from_hand_written_layouts(model, page):
    assert extractor.extract(model, [page]) == [
        f"New bridge {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    ]


@pytest.mark.parametrize("line_break", ["<br>", "<br/>", "</br>"])
def test_line_break_variants_separate_words(line_break):
    assert list(parse(f"<p>one{line_break}two</p>").texts.values()) == ["one two"]


def test_accuracy_on_held_out_layouts(model):
    forest = Forest(list(map(parse, generate_synthetic_pages(300, seed=1))))
    labels = extractor.main_text_mask(forest)
    predictions = forest.decode(model.logits(forest.features()))
    assert (labels == predictions)[forest.is_text].mean() >= 0.97


def test_decode_returns_highest_scoring_consistent_mask():
    forest = Forest([parse("<div><p>a<p>b</div><div>c<ul></ul></div>")])
    num_nodes = len(forest.parents)
    consistent_masks = [
        mask
        for mask in map(np.array, product((False, True), repeat=num_nodes))
        if (mask == (forest.over_subtree(mask & forest.is_text) > 0)).all()
    ]
    for logits in np.random.default_rng(0).normal(size=(100, num_nodes)):
        assert (forest.decode(logits) == max(consistent_masks, key=logits.dot)).all()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *'<>&/"=a ',
                *"<p> </p> <li> </div> <div <![ <!-- <? &#".split(),
                "9" * 5000,
            ]
        )
    )
)
def test_parses_arbitrary_input(fragments):
    page = parse("".join(fragments))
    assert all(parent < node for node, parent in enumerate(page.parents) if node)


def test_edge_case_pages(spark, model):
    pages = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><script>var p = '<p>no</p>';</script>": "",
        FIRST_PARAGRAPH: FIRST_PARAGRAPH,
        f"<article><p>{FIRST_PARAGRAPH}<p> A&amp;B &lt;i&gt;\n un<b>believ</b>able<br>&#x1F600; R&D": (
            f"{FIRST_PARAGRAPH} A&B <i> unbelievable 😀 R&D"
        ),
        f"<article><p>{FIRST_PARAGRAPH}<a href='cut": FIRST_PARAGRAPH,
        f"<nav><button>Open</nav><article><p>{FIRST_PARAGRAPH}": FIRST_PARAGRAPH,
        "<div>" * 3000 + f"<article><p>{FIRST_PARAGRAPH}": FIRST_PARAGRAPH,
        "<article>"
        + f"<p>{FIRST_PARAGRAPH}" * 20_000: " ".join([FIRST_PARAGRAPH] * 20_000),
    }
    actual = make_documents(spark, [(1, page) for page in pages] * 2).select(
        extractor.main_text("text", model)
    )
    assert [row[0][-500:] for row in actual.collect()] == [
        text[-500:] for text in pages.values()
    ] * 2
    assert [len(row[0]) for row in actual.collect()] == [*map(len, pages.values())] * 2
    assert (
        make_documents(spark, []).select(extractor.main_text("text", model)).count()
        == 0
    )


def test_query_extracts_article_text(spark, sample_dir):
    expected = []
    for page in table(sample_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)
