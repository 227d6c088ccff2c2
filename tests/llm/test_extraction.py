import html
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import row_multiset, create_df, collect_row_counts
from tests.llm.corpora import generate_text, read_parquet_rows
from threadmill.llm import plans
from threadmill.llm.extraction import (
    TemplateRule,
    count_ngram_doc_frequencies,
    extract_main_text,
    learn_templates,
)
from threadmill.llm.html_blocks import extract_text_blocks

PAGES_SCHEMA = "page_id long, url string, html string"
COOKIE_NOTICE = "We use biscuits to improve your visit to these pages"

# Synthetic pages, some deliberately malformed, mapped to the text expected from markup-based extraction alone.
HTML_TO_TEXT_CASES = {
    None: "",
    "": "",
    "just  text,\n1 < 2": "just text, 1 < 2",
    "\N{BOM}<title>t</title><P>a&amp;b&#233;&lt;p&gt;<BR>c<p>in<b>line</b> <i>x</i>": "a&bé<p> c\n\ninline x",
    '<script>var end = "</p>";</script><style>p{}</style><!-- <p>no</p> --><p title="a>b">yes</p>': "yes",
    "<nav>menu</nav><header>top</header><p>body</p><aside>side</aside><form>name</form><footer>end": "body",
    '<p>outside</p><article><header><h1>Title</h1></header><p>one <span class="ad">buy</span>two': "Title\n\none two",
    '<article><p>post</p><article>reply</article><div id="comments"><p>first!</div><p>more</article>': "post\n\nmore",
    '<form><div class="has-sidebar"><article>kept<form>search</form></article></div></form>': "kept",
    '<ul><li><a href="/">Home</a><li><a href="/a">About</a></ul><p>see <a>this</a> one too': "see this one too",
    '<p class="notice">skip<p>keep</b></div><div hidden>no</div><svg/>last<script>cut off': "keep\n\nlast",
    "<nav>only a menu</nav>": "",
    "<div>" * 5_000 + "<p>deep</p>" * 20_000: "\n\n".join(["deep"] * 20_000),
}


def make_non_semantic_page(host, *paragraphs):
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<div class="a">{generate_text(host, 6)}</div><div class="b">Welcome</div><div>{body}</div>'
        f'<div class="c">{COOKIE_NOTICE}</div><div>Page built in {len(body)} ms by the people of {host}</div>'
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from("abc"), min_size=1, max_size=25),
        min_size=1,
        max_size=5,
    )
)
def test_ngram_doc_frequencies_match_brute_force(pages):
    expected = Counter(
        ngram for page in pages for ngram in set(zip(page, page[1:], page[2:]))
    )
    ngrams, doc_frequencies = count_ngram_doc_frequencies(
        [" ".join(page).encode() for page in pages], 3
    )
    assert len(set(ngrams)) == len(expected) and sorted(doc_frequencies) == sorted(
        expected.values()
    )


def test_extraction_handles_markup_and_edge_case_rows(spark):
    rows = [
        (index, [None, "no host"][index % 2], page)
        for index, page in enumerate(HTML_TO_TEXT_CASES)
    ]
    rows += [
        (None, "https://copies.example/", "<p>the very same page comes five times</p>")
    ] * 5
    pages = create_df(spark, PAGES_SCHEMA, rows).selectExpr(
        "*", "'mine' AS text", "'mine' AS host"
    )
    expected = [
        *enumerate(HTML_TO_TEXT_CASES.values()),
        *[(None, "the very same page comes five times")] * 5,
    ]
    assert collect_row_counts(
        extract_main_text(pages), "page_id", "text", "host"
    ) == row_multiset(*((*row, "mine") for row in expected))


@pytest.mark.parametrize("part_bytes", [1 << 20, 4_000])
def test_removes_repeated_boilerplate_per_host_regardless_of_partition_size(
    spark, part_bytes
):
    articles = {
        index: [generate_text(index, 40), generate_text(-index - 1_000, 2)]
        for index in range(60)
    }
    articles[1] = [*articles[0], "a reprint with one more sentence at its end"]
    articles[2].append(
        f"{COOKIE_NOTICE}, it says, and nobody has ever asked why that is"
    )
    rows = [
        (
            index,
            f"http://Big.example:80/{index}",
            make_non_semantic_page("big", *paragraphs),
        )
        for index, paragraphs in articles.items()
    ]
    rows.append((100, "https://lone.example/", f"<p>{COOKIE_NOTICE}</p>"))
    articles[100] = [COOKIE_NOTICE]
    for index in range(200, 210):
        articles[index] = [
            generate_text(index, 30),
            *[generate_text("quoted", 20)] * (index % 2),
        ]
        body = "<p>".join(["", *articles[index], COOKIE_NOTICE])
        rows.append(
            (index, f"https://marked.example/?p={index}", f"<article>{body}</article>")
        )

    result = extract_main_text(
        create_df(spark, PAGES_SCHEMA, rows), TemplateRule(part_bytes=part_bytes)
    )
    assert dict(result.select("page_id", "text").collect()) == {
        page_id: "\n\n".join(paragraphs) for page_id, paragraphs in articles.items()
    }


def test_templates_from_previous_crawl_apply_to_single_new_page(spark):
    rows = [
        (
            index,
            "https://a.example/",
            make_non_semantic_page("a", generate_text(index, 20)),
        )
        for index in range(4)
    ]
    templates = learn_templates(create_df(spark, PAGES_SCHEMA, rows[:3]))
    assert extract_main_text(
        create_df(spark, PAGES_SCHEMA, rows[3:]), templates=templates
    ).first().text == generate_text(3, 20)


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<script>", "</x>", "<b><p>", "<a b= "]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start = time.process_time()
    extract_text_blocks(piece * 50_000)
    assert time.process_time() - start < 5


def test_empty_table(spark):
    assert (
        extract_main_text(create_df(spark, PAGES_SCHEMA, []))
        .select("page_id", "text")
        .isEmpty()
    )


def test_plan_extracts_articles_from_sample_pages(spark, data_dir):
    expected = []
    for page_id, url, page in read_parquet_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_row_counts(plans.page_texts(spark, data_dir)) == row_multiset(
        *expected
    )
