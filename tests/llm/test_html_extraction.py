"""Tests for HTML main text extraction. All pages are synthetic, and some are deliberately malformed."""

import pytest

from hazeline.llm.html_extraction import extract_main_text, find_consensus_paths
from hazeline.llm.page_outline import PageOutline
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import sort_rows, make_text, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
STORY, MORE = make_text(1, 40), make_text(2, 40)


def make_templated_page(page_id, article, comments):
    """Build a page whose class names do not indicate which element holds the main content."""
    return (
        f'<body class="page-{page_id}"><div class="w"><ul class="t"><li><a href="/">{make_text(0, 90)}</a></ul>'
        f'<div class="x-{page_id} k"><p>{article}</div><div class="z"><p>{comments}</div></div>'
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a &amp; b&#33; &lt;i&gt; &amp;amp; caf&eacute;", "a & b! <i> &amp; café"),
        (
            "<p> one\n\t two&nbsp;<b>th</b>ree <p><b>open<br><p>next</p>",
            "one two three\nopen\nnext",
        ),
        (
            '<title>t</title><style>p{}</style><script>a="</p><p>b"</script><!-- <p>c --><p>kept',
            "kept",
        ),
        (
            f"<header>{MORE}</header><nav>{MORE}</nav><p>kept</p><aside>{MORE}</aside><footer>{MORE}",
            "kept",
        ),
        (
            f'<div>{STORY}<div class="ad-slot">buy</div><form>name</form><p hidden>no</p>end</div>',
            f"{STORY}\nend",
        ),
        (
            f'<div><p class="cookieNotice">accept<p>{STORY}</div><ol id="comments"><li>{MORE * 3}</ol>',
            STORY,
        ),
        (
            f"<article><header><h1>Title</h1>by me</header><div>{STORY}</div></article>",
            f"Title\n{STORY}",
        ),
        (
            f'<div class="has-sidebar"><h1>Title</h1><div class="entry">{STORY}</div></div>',
            f"Title\n{STORY}",
        ),
        (f'<form><div class="menu">a</div><main>{STORY}</main></form>', STORY),
        (
            f'<div><div class="a">{STORY}</div><div class="b">{MORE}</div></div><div id="c">x</div>',
            f"{STORY}\n{MORE}",
        ),
        (
            f'<div>{STORY}<ul><li>one<li>two</ul><ol><li><a href="/">elsewhere</a></ol></div>',
            f"{STORY}\none\ntwo",
        ),
        (
            f'<div><div class="a">{STORY}</div><div class="b">{MORE[:100]}</div></div>',
            STORY,
        ),
        (
            f'<div><article>{STORY}</article><div class="b">{MORE} {MORE[:50]}</div></div>',
            STORY,
        ),
        ("</div></b><![odd]><p>kept</span> too", "kept too"),
        (
            '<P title="a>b" CLASS=x>1 < 2 <svg/>and<br/>3<DIV CLASS=Ad>no</DIV>',
            "1 < 2 and\n3",
        ),
        (
            '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>',
            "x = 1 # one",
        ),
        (
            f'<div><h2 id="related-work">Related</h2>{STORY}<h2 class="ad">buy</h2></div>',
            f"Related\n{STORY}",
        ),
        (
            f'<div><h2><span id="Social_life">Social life</span></h2>{STORY}</div>',
            f"Social life\n{STORY}",
        ),
        (f"<div>{STORY}<ul><li><a href=/home/>{MORE}</a></ul></div>", STORY),
        (
            f'<article class="comments-open"><h1>Title</h1>{STORY}<p class="comment">{MORE}',
            f"Title\n{STORY}",
        ),
        (
            f'<p>skip<div class="sidebar-left"><div class="sidebar">{MORE}</div><div id="nav-open"><article>'
            f"<header><h1>Title</h1></header>{STORY}</article></div></div>",
            f"Title\n{STORY}",
        ),
        (
            f'<div><h1>Title</h1>{STORY}</div><ol id="comments"><article><h1>Re</h1>{MORE * 3}',
            f"Title\n{STORY}",
        ),
        (f'<div>{STORY}</div><ol id="comments"><article><h1>Re</h1>{MORE * 3}', STORY),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param(
            f"&#{'9' * 5000}; &#{'0' * 5000}65;", "\ufffd A", id="long references"
        ),
        *(
            pytest.param("kept" + open_tag * 100_000, "kept", id=open_tag)
            for open_tag in ("<a ", "<!--", "<?", "<script>")
        ),
    ],
)
def test_extracts_main_text_from_single_page(html, expected):
    outline = PageOutline(html)
    assert outline.text_of(outline.find(outline.best_path())) == expected


def test_host_consensus_selects_article_when_comments_are_longer(spark, no_broadcast):
    articles = [make_text(seed, 60) for seed in range(8)] + ["short", ""]
    rows = [
        (n, f"http://Site.test/{n}", make_templated_page(n, article, make_text(99, 20)))
        for n, article in enumerate(articles)
    ]
    rows += [
        (10, "http://site.test/other", f"<section>{STORY}</section>"),
        (11, "http://alone.test/", rows[8][2]),
    ]
    pages = make_df(spark, PAGE_SCHEMA, rows)
    assert collect_sorted(find_consensus_paths(pages)) == [
        ("site.test", ["body div.w div.k.x-#", "body div.w div.z"])
    ]
    expected = [(n, article, True) for n, article in enumerate(articles)] + [
        (10, STORY, False),
        (11, make_text(99, 20), False),
    ]
    assert (
        collect_sorted(extract_main_text(pages), "page_id", "text", "by_consensus")
        == expected
    )


def test_consensus_ties_are_broken_by_path_name(spark):
    rows = [
        (0, "http://a.test/", f'<div class="{class_name}">text</div>')
        for class_name in "bbaaccc"
    ]
    assert collect_sorted(
        find_consensus_paths(make_df(spark, PAGE_SCHEMA, rows)), "paths"
    ) == [(["body div.c", "body div.a", "body div.b"],)]


def test_extracts_text_for_every_edge_case_row(spark):
    paragraphs = [make_text(seed) for seed in range(3000)]
    cases = [
        (1, "http://a.test/", None, ""),
        (2, "http://a.test/", "", ""),
        (3, "http://a.test/", "<nav>only a menu</nav>", ""),
        (None, None, "no markup 😀", "no markup 😀"),
        *[
            (
                4,
                "http://a.test/",
                "<article><p>" + "<p>".join(paragraphs),
                "\n".join(paragraphs),
            )
        ]
        * 2,
    ]
    result_df = extract_main_text(
        with_conflicting_columns(make_df(spark, PAGE_SCHEMA, cases))
    )
    assert collect_sorted(result_df, "page_id", "url", "text") == sort_rows(
        (*case[:2], case[3]) for case in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).count() == 0
