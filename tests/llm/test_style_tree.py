"""Test main-text extraction on synthetic sites, some with deliberately malformed markup."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from airshed.llm.dom import parse_page
from airshed.llm.pruning import extract_main_blocks
from airshed.llm.queries import main_texts
from airshed.llm.style_tree import extract_main_text, build_site_style_trees
from airshed.session import settings
from airshed.sources.dataset import read_table
from tests.llm.texts import collect_sorted_by_id, make_prose
from tests.samples import make_df, collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_article_blocks(page_number):
    return [
        make_prose(5, page_number),
        "Method",
        *(make_prose(30, 100 * page_number + n) for n in range(1, 2 + page_number % 4)),
    ]


def make_unlabelled_page(page_number, blocks):
    """Build a page with no semantic tags or classes to distinguish content from boilerplate."""
    title, heading, *paragraphs = blocks
    return (
        f"<div><div>The Aldwick Courier</div><div>Page {page_number} of today</div></div>"
        f"<div><div><h1>{title}</h1><h2>{heading}</h2>{''.join(f'<p>{paragraph}' for paragraph in paragraphs)}</div>"
        f"<div><p>{make_prose(25, -900 - page_number // 2 % 8)}</p></div></div><div><p>{make_prose(200, -999)}</p></div>"
    )


def collect_main_texts(spark, pages):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    return [
        row["text"]
        for row in collect_sorted_by_id(extract_main_text(pages_df), "page_id")
    ]


def test_detects_template_from_entropy_alone(spark):
    hosts = ["large.example"] * 30 + ["SMALL.example", "small.example"]
    pages = [
        (f"http://{host}/{n}", make_unlabelled_page(n, make_article_blocks(n)))
        for n, host in enumerate(hosts)
    ]
    pages += [pages[0]] * 60
    assert collect_main_texts(spark, pages) == [
        "\n\n".join(make_article_blocks(n)) for n in [*range(32), *[0] * 60]
    ]


def make_section_page(blocks):
    """Build a page with a different layout from `make_unlabelled_page`, also without semantic hints."""
    article_html = "".join(f"<p>{block}" for block in blocks)
    return f"<section><div>The Aldwick Almanac</div><div>{article_html}</div><div>{make_prose(60, -998)}</div></section>"


def test_removes_boilerplate_from_rare_layout_on_large_host(spark):
    markups = [
        (
            make_unlabelled_page(n, make_article_blocks(n))
            if n >= 5
            else make_section_page(make_article_blocks(n))
        )
        for n in range(1_000)
    ]
    pages = [(f"http://large.example/{n}", markup) for n, markup in enumerate(markups)]
    assert collect_main_texts(spark, pages) == [
        "\n\n".join(make_article_blocks(n)) for n in range(1_000)
    ]


def test_oversized_template_falls_back_to_per_page_lookup(spark):
    pages = [
        (
            n,
            "http://large.example/",
            make_unlabelled_page(n % 30, make_article_blocks(n % 30)),
        )
        for n in range(35)
    ]
    pages += [
        (n, "http://small.example/", make_section_page(make_article_blocks(n % 30)))
        for n in range(35, 40)
    ]
    pages += [(40, "http://large.example/", None), (41, None, "<p>alone")]
    rows = collect_sorted_by_id(
        extract_main_text(make_df(spark, PAGES_SCHEMA, pages), handed_nodes=2),
        "page_id",
    )
    assert [row["text"] for row in rows] == [
        *("\n\n".join(make_article_blocks(n % 30)) for n in range(40)),
        "",
        "alone",
    ]


def test_importance_propagates_up_every_level_of_deep_tree(spark):
    pages = [
        (n, "http://deep.example/", "<div>" * 21 + make_prose(20, n)) for n in range(3)
    ]
    expected = [(pytest.approx(0.9**height), False) for height in range(21, -1, -1)]
    assert (
        collect_sorted(
            build_site_style_trees(make_df(spark, PAGES_SCHEMA, pages)),
            "importance",
            "noisy",
        )
        == expected
    )


@pytest.mark.parametrize("url", ["http://large.example/", None])
def test_single_site_does_not_skew_partitions_when_broadcast_is_disabled(spark, url):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [
            (n, url, make_unlabelled_page(n % 40, make_article_blocks(n % 40)))
            for n in range(400)
        ],
    )
    expected = collect_sorted_by_id(extract_main_text(pages), "page_id")
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        rows = collect_sorted_by_id(
            extract_main_text(pages).withColumn("task", spark_partition_id()), "page_id"
        )
    partition_ids = [row.pop("task") for row in rows]
    assert rows == expected and max(map(partition_ids.count, partition_ids)) < 100


def test_detects_no_template_without_distinct_pages_to_compare(spark):
    urls = [
        "http://alone.example/",
        "http://copies.example/a",
        "http://copies.example/b",
    ]
    pages = [(url, make_unlabelled_page(1, make_article_blocks(1))) for url in urls]
    pages += [
        (url, make_unlabelled_page(n, make_article_blocks(n)))
        for n, url in enumerate([None, None, "no scheme", ""])
    ]
    full_texts = [
        "\n\n".join(text for _, text in parse_page(markup).blocks)
        for _, markup in pages
    ]
    assert collect_main_texts(spark, [*pages, (urls[0], None), (None, "")]) == [
        *full_texts,
        "",
        "",
    ]


def test_importance_decreases_as_more_pages_share_text(spark):
    texts = ["aaaa", "aaaa", "bbbb", "cccc"]
    pages = [
        (n, "http://a.example/", f"<div>same</div><div>{text}</div>")
        for n, text in enumerate(texts)
    ]
    content_importance = (4 * (1 / 2 + 1 + 1) / 3 - 1) / (4 - 1)
    assert collect_sorted(
        build_site_style_trees(make_df(spark, PAGES_SCHEMA, pages)),
        "importance",
        "noisy",
        "pages",
    ) == [
        (0.0, True, 4),
        (pytest.approx(0.9 * content_importance / 2), False, 4),
        (pytest.approx(content_importance), False, 4),
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a <b>b</b>c&amp;lt; \n&#233;&nbsp;d<br>e<p>1 < 2",
            ["a bc&lt; é d e", "1 < 2"],
        ),
        (
            "<title>t</title><SCRIPT>x='</p>'</SCRIPT ><style>p{}</style><!-- <p>c --><p title='>'>a",
            ["a"],
        ),
        ("<div>a<p>b</p>c<hr>d</div></div></p>e", ["a", "b", "c", "d", "e"]),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            "<header>x</header><nav>x</nav><p>a</p><aside>x</aside><form>x</form><footer>x",
            ["a"],
        ),
        (
            '<div id="cookieNotice">x</div><div class="top ad-1">x</div><div class="download">a</div>',
            ["a"],
        ),
        (
            '<p hidden>x<p style="display: none">x<div role="navigation">x</div><p>a',
            ["a"],
        ),
        (
            '<p>a <button>x</button>b<span class="ad">x<span>x</span>x</span> c <svg/>d<p><label>x<p>e',
            ["a b c d", "e"],
        ),
        (
            "<article><header><h1>a</h1></header><p>b<footer>x</footer></article>x",
            ["a", "b"],
        ),
        (
            '<article>a</article><div id="comments"><article>a much longer remark</article></div>',
            ["a"],
        ),
        (
            '<form><div class="sidebar-left"><main>a</main><div class="sidebar">x</div></div></form>',
            ["a"],
        ),
        ("<form><nav>x</nav><h1>a</h1><p>b</p></form>", ["a", "b"]),
        (
            "<div>the story itself</div><article>teaser</article>",
            ["the story itself", "teaser"],
        ),
        (
            "<div><a>Home</a> | <a>News</a> | <a>Shop</a></div><p>see <a>a</a>, <a>b</a> or <a>c</a>",
            ["see a, b or c"],
        ),
        (
            "<div>x</div><main><article>the story</article><div>more</div></main>",
            ["the story"],
        ),
        (
            "<div>x</div><main>the story<ul><li><a>one</a><li><a>two</a><li><a>three</a></ul></main>",
            ["the story"],
        ),
        ('<pre>a <span class="comment"># b</span></pre>', ["a # b"]),
        (
            '<div class="post has-comments tag-menu"><div class="post-header">a</div><p>b</div>',
            ["a", "b"],
        ),
        ("<p>a<script>never closed", ["a"]),
        pytest.param(
            "<p>&#" + "9" * 5_000 + ";",
            ["\N{REPLACEMENT CHARACTER}"],
            id="huge reference",
        ),
        pytest.param("<div>" * 50_000 + "a", ["a"], id="deep"),
        pytest.param("<p>a" * 50_000 + '<a href="' * 50_000, ["a"] * 50_000, id="long"),
    ],
)
def test_single_page_extraction_uses_markup_heuristics(markup, blocks):
    assert extract_main_blocks(parse_page(markup), ()) == blocks


@given(
    st.lists(
        st.sampled_from(
            [
                " ",
                *'< > </ /> <!-- --> = " p div li td a button script nav main & #x ;'.split(),
            ]
        )
    )
)
def test_arbitrary_markup_yields_nonempty_normalized_blocks(fragments):
    assert all(
        block and block == " ".join(block.split())
        for block in extract_main_blocks(parse_page("".join(fragments)), ())
    )


def test_dataset_main_texts_match_article_elements(spark, data):
    expected = []
    for page_id, markup in collect_sorted(
        read_table(spark, data, "pages"), "page_id", "html"
    ):
        fragments = re.split(
            r"<[^>]*>", re.search(r"(?s)<article>(.*)</article>", markup)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page_id, text, len(text)))
    assert (
        collect_sorted(main_texts(spark, data), "page_id", "text", "n_chars")
        == expected
    )
