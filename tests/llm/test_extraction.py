"""Test main-text extraction on layouts unseen in training. The test pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from termtide.llm import extraction, layouts, queries
from termtide.llm.html_tree import PageTree
from termtide.llm.tree_field import NodeFeatures, Forest, TreeCRF
from tests.llm.corpora import LONG_TEXT, documents, property_test_settings, prose
from tests.support import assert_rows_equal, make_df, collect_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
ONE = prose(1, 60)
TWO = prose(2, 45)
NOISE = prose(3, 25)
MENU_HTML = (
    "<ul><li><a href=/>Home<li><a href=/a>World news</a><li><a href=/b>Sport</a></ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}<p>Yes.<p>{TWO}"
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id=comments><article><p>{prose(4, 400)}</article></section></main>
        <aside><p>{NOISE}</aside><footer><p>{NOISE}</footer>""",
    "named": f"""<div class=cookie-banner>{NOISE}<button>OK</button></div>
        <div id=topNav>{MENU_HTML}</div><div class=post-body>{ARTICLE_HTML}</div>
        <div class=sidebar><p>{NOISE}</div>
        <div class=comments><div class=comment><p>{prose(4, 200)}</div></div>""",
    "nameless": f"""<div class=x1>{MENU_HTML}</div><div class=x2><div class=x3>{ARTICLE_HTML}</div>
        <div class=x4><h3>More</h3>{MENU_HTML}</div></div><div class=x5><div><a href=/u>ann</a><p>{NOISE}
        </div><div><a href=/u>bo</a><p>{NOISE}</div></div><div class=x6>&copy; Site</div>""",
    "table": f"""<table><tr><td colspan=2><a href=/>Site</a><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}
        <tr><td colspan=2>&copy; Site, <a href=/i>imprint</a></table>""",
    "bare": f"<nav>{MENU_HTML}</nav>{ARTICLE_HTML}<footer>{NOISE}</footer>",
    "main only": f"<div role=navigation>{MENU_HTML}</div><main>{ARTICLE_HTML}</main><div>{NOISE}</div>",
    "in a form": f"<form id=page>{MENU_HTML}<div id=content>{ARTICLE_HTML}</div><div id=footer>{NOISE}</form>",
    "misleading frame": f"<div class='page has-sidebar'><article>{ARTICLE_HTML}</article>{MENU_HTML}</div>",
    "line breaks": f"<div>{MENU_HTML}</div><div><h1>Title</h1>{ONE}<br><br>Yes.<br>{TWO}</div>",
    "teasers": f"""<aside><article><h2><a href=/t>Other</a></h2><p>{NOISE}</article></aside>
        <div class=entry>{ARTICLE_HTML}</div>""",
    "split": f"""<div class=menu>{MENU_HTML}</div><div id=main><h1>Title</h1><div class=part><p>{ONE}
        </div><div class=ad>{NOISE}</div><div class=part><p>Yes.<p>{TWO}</div></div>""",
    "compound names": f"""<div id=mainnav>{MENU_HTML}</div><div class=postbody>{ARTICLE_HTML}
        <div class=adbox><p>{NOISE}</div><ol class=commentlist><li><p>{NOISE}</ol></div>""",
    "own header": f"""<header>{NOISE}</header>
        <article><header><h1>Title</h1></header><p>{ONE}<p>Yes.<p>{TWO}</article>""",
    "named inline markup": f"""<nav>{MENU_HTML}</nav><article><h1>Title</h1>
        <p>{ONE.replace(" ka", " <a class=ext href=/>k</a><span class=s>a</span>")}
        <p>Yes.<span hidden>{NOISE}</span><p>{TWO}</article>""",
    "interrupted": f"""<article><h1>Title</h1><div class=share>{MENU_HTML}</div><p>{ONE}
        <div class=advert>{NOISE}</div><h2>Yes.</h2><script>document.write("<p>no")</script>
        <aside>{NOISE}</aside><p>{TWO}<p style="display: none">{NOISE}
        <form><p>{NOISE}<input></form><footer>{NOISE}</footer></article>""",
}


@pytest.fixture(scope="module")
def extractor(spark, supplied_dir):
    pages_df = queries.read(spark, supplied_dir, "pages")
    return extraction.fit_extractor(layouts.generate_labelled_pages(pages_df))


def extract_all_text(page):
    tree = PageTree(page)
    return tree.text([True] * len(tree.tags))


def test_extracts_articles_from_supplied_pages(spark, supplied_dir, extractor):
    pages_df = queries.read(spark, supplied_dir, "pages")
    expected = []
    for page_id, url, page in collect_rows(pages_df):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(extraction.extract_text(pages_df, extractor), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(extractor, layout):
    assert extraction.extract_main_texts([LAYOUTS[layout]], extractor) == [
        f"Title {ONE} Yes. {TWO}"
    ]


@pytest.mark.parametrize(
    "page",
    ["{}", "<p>{}</p>", "<article>{}</article>", "<body><article><p>{}", "<main><p>{}"],
)
def test_single_text_block_is_extracted_unchanged(extractor, page):
    texts = ["Hi.", "A short note on its own.", ONE]
    assert (
        extraction.extract_main_texts([page.format(text) for text in texts], extractor)
        == texts
    )


@pytest.mark.parametrize("n_words", [1, 10, 100])
def test_long_article_is_not_classified_as_boilerplate(extractor, n_words):
    page = f"<div>{MENU_HTML}</div><div><h1>Title</h1>{f'<p>{prose(1, n_words)}' * 1000}</div>"
    assert (
        len(extraction.extract_main_texts([page], extractor)[0].split())
        == 1 + 1000 * n_words
    )


def test_accuracy_on_held_out_random_layouts(extractor):
    labelled_pages = [
        layouts.generate_labelled_page(ONE.split(), seed)
        for seed in range(10_000, 10_300)
    ]
    expected = [tree.text(tree.labels) for tree in map(PageTree, labelled_pages)]
    actual = extraction.extract_main_texts(
        [re.sub(' data-content="."', "", p) for p in labelled_pages], extractor
    )
    assert np.mean([a == b for a, b in zip(actual, expected)]) >= 0.9


def test_handles_edge_case_pages(spark, extractor):
    long_page = f"<nav>{MENU_HTML}</nav><article><h1>😀</h1><p>{LONG_TEXT}</p>{f'<p>{ONE}' * 2000}</article>"
    text = " ".join(["😀", LONG_TEXT, *[ONE] * 2000])
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", f"<nav>{MENU_HTML}</nav>"),
        *[(3, "u", long_page)] * 2,
    ]
    expected = [(*row[:2], "", 0) for row in rows[:3]] + [(3, "u", text, len(text))] * 2
    pages_df = documents(spark, rows, PAGE_SCHEMA).withColumnRenamed("key", "text")
    assert_rows_equal(extraction.extract_text(pages_df, extractor), expected)


def test_empty_crawl_returns_no_rows_and_fit_requires_labels(spark, tmp_path):
    pages_df = make_df(spark, PAGE_SCHEMA, [])
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows_equal(queries.main_text(spark, str(tmp_path)), [])
    with pytest.raises(ValueError, match="no labelled pages"):
        extraction.fit_extractor(pages_df)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a<b>b</b><span class=x>c</span> <i>d</i><br>e</p><p>f", "abc d e f"),
        ("<p>&amp;lt; &#233;&eacute;&#x1F600; &nbsp;\n x < y", "&lt; éé😀 x < y"),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>c -->a',
            "a",
        ),
        ('<p title="a > b">c<svg><text>d</text></svg><select><option>e</select>', "c"),
        ("<b><p>one</b>two</p>three</div></p>four", "onetwo three four"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=["inline", "references", "unseen", "attributes", "misnested", "deep"],
)
def test_parsed_text_matches_browser_rendering(page, text):
    assert extract_all_text(page) == text


_HTML_FRAGMENTS = '<p> </p> <b> </b> <a </a> <li> <td> </table> <![ <!-- <svg> <div/> &# x > " \x00 </h1>'


@property_test_settings
@given(
    st.lists(st.sampled_from([*_HTML_FRAGMENTS.split(), " ", "<i id=x>", "</i>"])).map(
        "".join
    )
)
def test_malformed_html_does_not_raise(extractor, page):
    assert len(extraction.extract_main_texts([page], extractor)[0]) <= len(page)


def test_sum_product_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    parents = np.array([0, 0, 1, 1, 0])
    kinds = np.arange(5) % 2
    crf = TreeCRF(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)))
    expected = np.zeros((5, 3))
    for states in map(np.array, product(range(3), repeat=5)):
        pairwise_scores = crf.pairwise[kinds, states[parents], states][1:]
        expected[range(5), states] += np.exp(
            crf.unary[range(5), states].sum() + pairwise_scores.sum()
        )
    forest = Forest(parents, np.array([0, 1, 2, 2, 1]))
    marginals, _, log_partition = crf.infer(
        NodeFeatures(forest, kinds, np.arange(5), np.arange(5))
    )
    assert marginals * np.exp(log_partition) == pytest.approx(expected)
