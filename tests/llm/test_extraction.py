"""Main-text extraction. The pages written out here are made up for the tests."""

import html
import re
import time
from itertools import pairwise, product

import numpy as np
import pytest

from ballpark.llm import queries
from ballpark.llm.crf import LinearChainCRF, compute_marginals
from ballpark.llm.extraction import (
    extract_main_text,
    extract_page_text,
    create_synthetic_training_pages,
    train_extractor,
)
from ballpark.llm.html_blocks import parse_page
from ballpark.llm.page_features import extract_block_features
from ballpark.llm.page_layouts import generate_synthetic_pages
from tests.llm.builder_pages import BUILDER_PAGES
from tests.llm.sample_pages import MISLEADING_PAGES, FULL_SITE_PAGES, html_and_main_text
from tests.llm.support import with_clashing_columns
from tests.support import make_df, read_source, sorted_rows

ARTICLE_TEXT = "The council met on Tuesday and, after a long debate about the costs, voted to rebuild the old bridge."
ASIDE_TEXT = "We think that you will agree that this is a long and rather well-formed sentence, like any in an article."


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(create_synthetic_training_pages(spark))


def extract_texts(spark, model, pages) -> list[str]:
    df = make_df(spark, enumerate(pages), page_id="bigint", html="string")
    return [
        text for _, text in sorted_rows(extract_main_text(df, model), "page_id", "text")
    ]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>a <b>b</b>c\n\t d<br>e</p><p> </p>", ["a bc d e"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &nosuch;</p>",
            ["<p> &amp; é😀 &nosuch;"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c --><p hidden>h<p>shown',
            ["shown"],
        ),
        (
            "<div>before<p><b>one<p>two</div>after</span>wards",
            ["before", "one", "two", "afterwards"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        ("<div>" * 20_000 + "deep<![oops[ <a href='", ["deep"]),
        (
            "<div>one <noscript><p>no</p></noscript><template><div>no</div></template>block</div>",
            ["one block"],
        ),
    ],
    ids=[
        "white space",
        "references",
        "not shown",
        "unclosed tags",
        "lists and tables",
        "deep and cut off",
        "unbroken",
    ],
)
def test_parses_leaf_blocks(page, texts):
    assert [block.text for block in parse_page(page).blocks] == texts


def test_block_features_include_ancestors():
    page = parse_page('<div id="mainNav"><li><a>go</a> on<li><b class="x-y">z</div>')
    first_features, second_features = map(set, extract_block_features(page))
    assert (page.blocks[0].tag, page.blocks[0].link_share) == ("li", 0.5)
    assert first_features & second_features >= {
        "outside in div",
        "outside in li",
        "outside marked short",
        ".main",
        ".nav",
    }
    assert second_features - first_features >= {".x", ".y"}


@pytest.mark.parametrize(
    "page",
    [
        "<b><div>" + "<i>x" * 20_000 + "</b>" * 20_000,
        "<li><ul>" + "<i>x" * 20_000 + "<li></li>" * 20_000,
        "".join(
            f"<x-{n}><div class='{'abcdefghij'[n % 10] * (n % 97)}{chr(97 + n % 26)}'>x"
            for n in range(10_000)
        ),
        "<header>x</header>" * 20_000,
    ],
    ids=["stray end tags", "implied end tags", "deep with many names", "many headers"],
)
def test_malformed_html_runtime_is_comparable_to_well_formed_html(model, page):
    def measure_cpu_seconds(markup: str) -> float:
        start = time.process_time()
        extract_page_text(markup, model)
        return time.process_time() - start

    assert measure_cpu_seconds(page) < 5 * measure_cpu_seconds("<p>x</p>" * 20_000)


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    for length in (1, 2, 3, 7) * 5:
        scores, transitions = 2 * rng.standard_normal(length), rng.standard_normal(
            (2, 2)
        )
        label_sequences = np.array(list(product([0, 1], repeat=length)))
        transition_ids = (
            [2 * prev + curr for prev, curr in pairwise([0, *labels, 0])]
            for labels in label_sequences
        )
        transition_counts = np.array(
            [np.bincount(ids, minlength=4) for ids in transition_ids]
        )
        probs = np.exp(
            label_sequences @ scores + transition_counts @ transitions.reshape(-1)
        )
        probs /= probs.sum()

        features = [[str(position)] for position in range(length)]
        model = LinearChainCRF(
            {name: score for (name,), score in zip(features, scores.tolist())},
            transitions.tolist(),
        )
        assert (
            model.decode(features)
            == label_sequences[probs.argmax()].astype(bool).tolist()
        )
        marginals, expected_transitions = compute_marginals(
            np.tile(scores, 2), transitions, np.array([0, length, 2 * length])
        )
        assert marginals == pytest.approx(np.tile(probs @ label_sequences, 2))
        assert expected_transitions.reshape(-1) == pytest.approx(
            2 * probs @ transition_counts
        )


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    pages = [
        f"""<header><h1>Daily Example</h1><p>{ASIDE_TEXT}</p></header><nav><a href=/>Home</a></nav>
            <div class="cookie-banner">{ASIDE_TEXT} <button>OK</button></div>
            <main><article><header><h1>Bridge</h1></header><p>{ARTICLE_TEXT}</p><div class="ad-slot">{ASIDE_TEXT}</div>
            <ul><li>Yes</li></ul><form><label>E-mail</label></form>
            <section id="comments"><h2>Replies</h2><article><p>{ASIDE_TEXT}</p></article></section></article>
            <aside><p>{ASIDE_TEXT}</p></aside></main><footer>{ASIDE_TEXT}</footer>""",
        f"""<div id="topMenu"><a href=/>Home</a></div><div id="content"><h1>Bridge</h1><div>{ARTICLE_TEXT}</div><p>Yes</div>
            <div class="sidebar"><p>{ASIDE_TEXT}</div><div class="comment"><p>{ASIDE_TEXT}</div><div id="footer">{ASIDE_TEXT}</div>""",
        f"""<div><a href=/>Home</a> | <a href=/n>All the news</a></div><div><h1>Bridge</h1><p>{ARTICLE_TEXT}<p>Yes</div>
            <ul><li><a href=/1>Another story</a><li><a href=/2>One more</a></ul><div>&copy; Daily Example</div>""",
    ]
    pages.append(f'<form><div class="page has-banner">{pages[1]}</div></form>')
    assert (
        extract_texts(spark, model, pages) == [f"Bridge\n\n{ARTICLE_TEXT}\n\nYes"] * 4
    )


def test_wrapper_names_do_not_mark_article_as_boilerplate(spark, model):
    article = f"<h1>Bridge</h1><p>{ARTICLE_TEXT}</p><p>{ARTICLE_TEXT}</p>"
    menu = "<nav><a href=/>Home</a></nav>"
    sidebar = f'<div class="sidebar"><p>{ASIDE_TEXT}</p></div>'
    replies = f"<article><p>{ASIDE_TEXT}</p></article>" * 9
    pages = [
        f'{menu}<div class="content-sidebar-wrap"><main>{article}</main>{sidebar}</div><footer>{ASIDE_TEXT}</footer>',
        f'{menu}<div class="layout has-sidebar"><div class="post">{article}</div>{sidebar}</div>',
        f'{menu}<article class="post category-social tag-search">{article}</article><div id="comments">{replies}</div>',
        f'{menu}<main class="with-ads"><article class="comments-open">{article}<p class="ad">{ASIDE_TEXT}</article></main>',
        f'{menu}<form id="page"><div id="content">{article}</div><form><p>{ASIDE_TEXT}</p></form></form>',
        f'<article>{article}</article><div class="related"><article><h1>Other</h1><p>{ASIDE_TEXT}</p></article></div>',
        f'<div id="header"><h1>Daily Example</h1><p>{ASIDE_TEXT * 3}</p></div><article>{article}</article>',
    ]
    assert extract_texts(spark, model, pages) == [
        f"Bridge\n\n{ARTICLE_TEXT}\n\n{ARTICLE_TEXT}"
    ] * len(pages)


def test_keeps_headline_inside_article_header(spark, model):
    pages = [
        f'<article><header class="entry-header"><h1 class="entry-title">Bridge</h1></header><p>{ARTICLE_TEXT}</p></article>',
        f"<header><h1>Daily Example</h1></header><main><header><h1>Bridge</h1></header><p>{ARTICLE_TEXT}</p></main>",
        f'<article><div class="post-header"><h1><a href="/bridge">Bridge</a></h1></div><p>{ARTICLE_TEXT}</p></article>',
        f'<div role="banner"><h1>Daily</h1></div><div role="main"><h1>Bridge</h1><p>{ARTICLE_TEXT}</p></div><p>{ASIDE_TEXT}</p>',
    ]
    assert extract_texts(spark, model, pages) == [f"Bridge\n\n{ARTICLE_TEXT}"] * len(
        pages
    )


@pytest.mark.parametrize("name", MISLEADING_PAGES)
def test_text_density_outweighs_misleading_tags_and_names(model, name):
    page, expected = html_and_main_text(MISLEADING_PAGES[name])
    assert extract_page_text(page, model) == expected


def test_precision_and_recall_on_unseen_site_layouts(spark, model):
    pages, texts = zip(*map(html_and_main_text, FULL_SITE_PAGES.values()))
    actual_and_expected = extract_texts(spark, model, pages), texts
    actual, expected = (
        [set(filter(None, text.split("\n\n"))) for text in page_texts]
        for page_texts in actual_and_expected
    )
    true_positives = sum(
        len(actual_blocks & expected_blocks)
        for actual_blocks, expected_blocks in zip(actual, expected)
    )
    assert true_positives >= 0.95 * sum(
        map(len, expected)
    ) and true_positives >= 0.95 * sum(map(len, actual))


@pytest.mark.parametrize("name", BUILDER_PAGES)
def test_extracts_main_text_from_site_builder_markup(request, model, name):
    if name == "paywall":
        request.applymarker(
            pytest.mark.xfail(
                strict=True, reason="Sites give that name to the article's text as well"
            )
        )
    page, expected = html_and_main_text(BUILDER_PAGES[name])
    assert extract_page_text(page, model) == expected


def test_accuracy_on_held_out_layouts(spark, model):
    pages, texts = zip(*generate_synthetic_pages(300, seed=1))
    assert (
        np.mean(
            [
                actual == text
                for actual, text in zip(extract_texts(spark, model, pages), texts)
            ]
        )
        > 0.97
    )


def test_learns_site_specific_layout_from_labels(spark):
    def make_page(text):
        return (
            f'<div class="zig"><p>{ASIDE_TEXT}</div><footer class="zag">{text}</footer>'
        )

    rows = [
        *((make_page(f"Text {i}"), f"Text {i}") for i in range(20)),
        (None, ""),
        (make_page("x"), None),
    ]
    model = train_extractor(
        with_clashing_columns(make_df(spark, rows, html="string", main_text="string"))
    )
    assert extract_texts(spark, model, [make_page("New text")]) == ["New text"]


def test_page_texts_query_returns_article_text(spark, data_dir):
    expected = []
    for page in read_source(data_dir, "pages"):
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_rows(queries.page_texts(spark, data_dir)) == sorted(expected)


def test_edge_case_rows(spark, model):
    long_page = f"<article>{f'<p>{ARTICLE_TEXT}' * 5000}</article>"
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (2, "", "old"),
        (3, "<nav><a>Home</a></nav>", None),
        (None, long_page, None),
    ]
    df = with_clashing_columns(
        make_df(spark, rows, page_id="bigint", html="string", text="string")
    )
    actual = sorted_rows(extract_main_text(df, model), "page_id", "n_chars")
    assert actual == [
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 0),
        (None, 5000 * (len(ARTICLE_TEXT) + 2) - 2),
    ]


def test_empty_inputs(spark):
    empty_df = make_df(spark, [], html="string", main_text="string")
    assert (
        extract_main_text(
            empty_df, train_extractor(create_synthetic_training_pages(spark, 20))
        ).collect()
        == []
    )
    assert extract_texts(spark, train_extractor(empty_df), [f"<p>{ARTICLE_TEXT}"]) == [
        ""
    ]
