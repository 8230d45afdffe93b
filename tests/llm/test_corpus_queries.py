import html
import re

import pytest

from hazeline.llm import queries, queries_sql
from hazeline.sources.tables import read_table
from tests.builders import collect_sorted
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.url_verdicts, queries.exact_duplicates]
)
def test_query_matches_sql(spark, medium_dir, query):
    expected = run_sql(getattr(queries_sql, query.__name__.upper()), medium_dir)
    assert_same_rows(query(spark, medium_dir).toArrow(), expected)


def test_page_texts_extracts_article_blocks(spark, medium_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = collect_sorted(read_table(spark, medium_dir, "pages"), "page_id", "html")
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]
    assert (
        collect_sorted(
            queries.page_texts(spark, medium_dir), "page_id", "text", "n_chars"
        )
        == expected
    )
