"""Tests for main-text extraction, using synthetic pages that differ from the training set."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from maltmatch.llm import reports
from maltmatch.llm.decision_tree import Split, tree_to_sql, fit_tree
from maltmatch.llm.html_blocks import split_blocks
from maltmatch.llm.html_examples import generate_example_pages
from maltmatch.llm.html_text import FEATURES, MainTextExtractor, extract_text_blocks
from tests.helpers import assert_same_rows, get_executed_plan, read_pandas
from tests.llm.odd_texts import LONG_TEXT, generate_text, add_conflicting_columns

TITLE, FIRST, SHORT, LAST, OTHER = (
    " ".join(generate_text(seed, n).split())
    for seed, n in enumerate([6, 48, 3, 65, 24])
)
ARTICLE = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
    + "</ul>"
)
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><main>{ARTICLE}</main><footer><p>{OTHER}</p></footer>",
    f"<div class=cookieBanner>{OTHER}</div><article>{ARTICLE}<aside>{OTHER}</aside></article>",
    f"<article>{ARTICLE}<div id=comments><article><p>{OTHER} {OTHER}</p></article></div></article>",
    f"<div>{MENU}</div><div id=x><p>{OTHER}</div><article>{ARTICLE}</article><div>{OTHER}</div>",
    f"<body class=has-sidebar><form><article>{ARTICLE}</article><p>{OTHER}</p></form></body>",
    f"<div class=nav>{MENU}</div><div class='entry-content'>{ARTICLE}<form>{OTHER}</form></div>",
    f"<div class=a>{MENU}</div><div class=b>{ARTICLE}</div><div class=c>{MENU}<p>By us, 2020</div>",
    f"<table><tr><td>{MENU}<td>{ARTICLE}<td><p>Buy it now</table>",
    f"<div>{MENU}</div><div>{ARTICLE}</div><div><div><p>{OTHER}</div><div><p>{OTHER}</div></div>",
    f"<div><p>{OTHER}</div><div>{MENU}</div><div>{ARTICLE}</div><div><p>{OTHER}</div>",
    f"<div class=page-and-sidebar><div class=header>{OTHER}</div><main>{ARTICLE}</main></div>",
    MENU
    + ARTICLE.replace("</h1>", "</h1><div class=post-body>")
    + f"</div><div>{OTHER}</div>",
    ARTICLE,
]

# Layouts with misleading tags, classes or ids, mapped to the blocks expected after the article.
TEASER = f"<article><h3>Read on</h3><p>{OTHER}</p></article>"
LINK = "The whole report of the committee"
MISLEADING_LAYOUTS = {
    f'<div class="layout sidebar-right"><article>{ARTICLE}</article></div>': [],
    f'<article class="post comments-open">{ARTICLE}</article>': [],
    f"<form>{MENU}<div class=content>{ARTICLE}</div></form>": [],
    f"<main>{ARTICLE}</main><div>{TEASER}</div>": [],
    f"{TEASER}<div>{ARTICLE}</div>": [],
    f'<article>{ARTICLE}<section id="market-share"><p>{FIRST}</section></article>': [
        FIRST
    ],
    f"<article>{ARTICLE}<p><a href=/r>{LINK}</a></p><p>{FIRST}</p></article>": [
        LINK,
        FIRST,
    ],
    f"<article>{ARTICLE}<div class=kommentare><p>{OTHER}</p></div></article>": [],
}
PAGE_WRAPPERS = ("%s", f"<body><nav>{MENU}</nav>%s<footer>By us, 2020</footer></body>")

COUNT_FEATURES = [
    name for name in FEATURES if name.endswith(("words", "link_density", "share"))
]
LOCAL_CONTEXT_FEATURES = [
    name for name in FEATURES if name.startswith(("words", "link", "prev", "next"))
]


@pytest.fixture(scope="module")
def extractor(spark) -> MainTextExtractor:
    return MainTextExtractor.fit(generate_example_pages(spark))


def create_pages_df(spark, sources):
    return spark.createDataFrame([(source,) for source in sources], "html string")


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a &amp; b&#33; &eacute;&lt;p&gt; &am</p>", ["a & b! é<p> &am"]),
        ("<p> one\n\t<b>tw</b>o<br>three<br> <br>four", ["one two three", "four"]),
        (
            '<title>t</title><script>x = "</p><p>no"</script><style>p {}</style>yes',
            ["yes"],
        ),
        (
            "<!-- <p>no --><![odd]><p title='a > b'>1 < 2<p hidden>no<p>3",
            ["1 < 2", "3"],
        ),
        ("<ul><li><b>a<li>b</ul></div>c", ["a", "b", "c"]),
        ("<div>" * 3000 + "deep", ["deep"]),
        ("cut" + '<a b="' * 50_000, ["cut"]),
        (f"&#{'9' * 6000}; &#{'0' * 6000}65;", ["\ufffd A"]),
    ],
    ids=[
        "references",
        "breaks",
        "unshown",
        "comments",
        "unclosed",
        "deep",
        "cut",
        "numbers",
    ],
)
def test_splits_html_into_normalized_text_blocks(source, blocks):
    assert [block.text for block in split_blocks(source)] == blocks


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href> <br> <td> <svg/> <!-- < > & x &#0; \0".split()
        )
    )
)
def test_parses_arbitrary_malformed_html(fragments):
    assert all(
        block.words and block.link_density <= 1
        for block in split_blocks(" ".join(fragments))
    )


def test_extracts_only_article_from_unseen_layouts(spark, extractor):
    article = "\n".join([TITLE, FIRST, SHORT, LAST])
    result_df = extractor.extract(create_pages_df(spark, LAYOUTS))
    assert dict(result_df.collect()) == dict.fromkeys(LAYOUTS, article)
    assert "Exchange" not in get_executed_plan(result_df)


def test_extracts_article_despite_misleading_markup(spark, extractor):
    expected = {
        wrapper % layout: "\n".join([TITLE, FIRST, SHORT, LAST, *extra_blocks])
        for layout, extra_blocks in MISLEADING_LAYOUTS.items()
        for wrapper in PAGE_WRAPPERS
    }
    assert (
        dict(extractor.extract(create_pages_df(spark, expected)).collect()) == expected
    )


@pytest.fixture(scope="module")
def bare_blocks(spark):
    """Return labelled held-out blocks, with classes and ids removed and semantic tags as divs."""
    stripped_html = F.regexp_replace("html", r" (class|id)=('[^']*'|[^ >]*)", "")
    semantic_tag_pattern = "(article|aside|footer|form|header|main|nav|section)>"
    plain_html = F.regexp_replace(stripped_html, semantic_tag_pattern, "div>")
    held_out_df = generate_example_pages(spark, 400, seed=99).withColumn(
        "html", plain_html
    )
    blocks_df = held_out_df.select(F.inline(extract_text_blocks("html")))
    return blocks_df.withColumn("label", F.col("text").startswith("story")).cache()


def compute_accuracy(tree, blocks_df, zeroed=()) -> float:
    features = [F.lit(0).alias(name) if name in zeroed else name for name in FEATURES]
    eval_df = blocks_df.select("label", F.struct(*features).alias("block"))
    return eval_df.agg(
        F.expr(f"avg(int(label = {tree_to_sql(tree, 'block')}))")
    ).first()[0]


def test_uses_count_and_context_features_without_semantic_markup(
    extractor, bare_blocks
):
    assert bare_blocks.where("furniture + shared_furniture + abs(marked) > 0").isEmpty()
    baseline_accuracy = compute_accuracy(extractor.tree, bare_blocks)
    assert baseline_accuracy >= 0.9
    assert (
        compute_accuracy(extractor.tree, bare_blocks, zeroed=LOCAL_CONTEXT_FEATURES)
        < baseline_accuracy - 0.01
    )
    assert compute_accuracy(extractor.tree, bare_blocks, zeroed=COUNT_FEATURES) < 0.75


def test_tree_trained_on_count_features_only_is_accurate(spark, bare_blocks):
    count_extractor = MainTextExtractor.fit(
        generate_example_pages(spark, 800), features=COUNT_FEATURES
    )
    assert compute_accuracy(count_extractor.tree, bare_blocks) >= 0.9


def test_handles_edge_case_pages(spark, extractor):
    long_page = f"<article><p>{LONG_TEXT}"
    expected = [(source, "") for source in (None, "", MENU, MENU)]
    expected.append((long_page, " ".join(LONG_TEXT.split())))
    pages_df = add_conflicting_columns(
        create_pages_df(spark, [source for source, _ in expected]), "text"
    )
    assert_same_rows(extractor.extract(pages_df).select("html", "text"), expected)
    assert extractor.extract(create_pages_df(spark, [])).isEmpty()


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(source: str) -> str:
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    sample_pages = read_pandas(sample_dir, "pages")
    rows = zip(
        sample_pages.page_id, sample_pages.url, map(extract_article, sample_pages.html)
    )
    assert_same_rows(
        reports.page_texts(spark, sample_dir), [(*row, len(row[2])) for row in rows]
    )


def test_training_labels_determine_extracted_text(spark):
    labelled_df = create_pages_df(spark, [MENU + ARTICLE] * 3).selectExpr(
        "html", "'Section 0' AS text"
    )
    assert (
        MainTextExtractor.fit(labelled_df).extract(labelled_df).first().text
        == "Section 0"
    )
    assert MainTextExtractor.fit(labelled_df.limit(0)).tree is False


def test_tree_splits_at_midpoint_and_stops_at_pure_nodes():
    features = {"noise": np.array([0, 1, 0, 1]), "size": np.array([1, 2, 8, 9])}
    labels = np.array([False, False, True, True])
    assert fit_tree(features, labels, 5) == Split("size", 5.0, False, True)
