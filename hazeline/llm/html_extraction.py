"""Extract the main text of web pages using per-host consensus on the content path.

Scoring a page in isolation is unreliable, because its comments or teasers may be longer than its article. However,
sites reuse a small number of templates. Each page therefore votes for the path of its highest-scoring container, Spark
aggregates the votes by host, and a second pass extracts every page using its host's consensus paths.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr

from hazeline.llm.batches import iter_utf8_bytes
from hazeline.llm.page_outline import PageOutline
from hazeline.llm.rows import column, text_or_empty
from hazeline.llm.url_filter import url_host
from hazeline.operators.joins import lookup_join
from hazeline.runtime.scratch import materialize

MIN_VOTES = 2
MIN_VOTE_SHARE = 0.1
_EXTRACTION_TYPE = pa.struct(
    [("text", pa.string()), ("path", pa.string()), ("by_consensus", pa.bool_())]
)


def find_consensus_paths(
    pages: DataFrame,
    min_votes: int = MIN_VOTES,
    min_share: float = MIN_VOTE_SHARE,
    *,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each `host` with its consensus `paths`, sorted by descending vote count and then by path.

    A path needs at least `min_votes` votes and `min_share` of its host's total, so a host has at most 1 / `min_share`
    paths. Every row counts as a vote, including duplicates, unless it has no host or no prose.
    """
    host_pages = pages.select(
        url_host(text_or_empty(url)).alias("host"), text_or_empty(html).alias("html")
    )
    votes = host_pages.where("host <> ''").select(
        "host", _best_path_column(col("html")).alias("path")
    )
    vote_counts = materialize(
        votes.groupBy("host", "path").agg(count("path").alias("votes"))
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    candidates = lookup_join(
        vote_counts.where(col("votes") >= max(min_votes, 1)), host_totals, ["host"]
    )
    winners = candidates.where(col("votes") >= min_share * col("turnout"))
    return materialize(
        winners.groupBy("host").agg(
            expr("sort_array(collect_list((-votes, path))).path AS paths")
        )
    )


def extract_main_text(
    pages: DataFrame,
    winners: DataFrame | None = None,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text`, container `path` and whether it was chosen `by_consensus`.

    `winners` is the output of `find_consensus_paths`, computed from `pages` by default. Each page uses the first
    consensus path it contains and falls back to its own highest-scoring container. The text excludes menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and comments. Character references are decoded,
    whitespace within a block is collapsed to one space, and blocks are joined with newlines; a `<br>` ends a block.

    Pages are parsed in full, even if very long or malformed. Null HTML, empty HTML and pages without prose produce
    empty text. A page without a host uses its own highest-scoring container. Duplicate rows and rows with null IDs are
    preserved. Other columns are ignored, and empty input returns no rows.
    """
    if winners is None:
        winners = find_consensus_paths(pages, url=url, html=html)
    host_pages = pages.select(
        column(key).alias("page_id"),
        column(url).alias("url"),
        url_host(text_or_empty(url)).alias("host"),
        text_or_empty(html).alias("html"),
    )
    extracted = lookup_join(host_pages, winners, ["host"]).withColumn(
        "main", _main_text_column(col("html"), col("paths"))
    )
    return extracted.select("page_id", "url", "main.*")


def _best_path_column(html: Column) -> Column:
    @arrow_udf("string")
    def best_path_udf(pages: pa.Array) -> pa.Array:
        outlines = (
            PageOutline(page.decode(errors="replace"))
            for page in iter_utf8_bytes(pages)
        )
        return pa.array([outline.best_path() for outline in outlines], pa.string())

    return best_path_udf(html)


def _main_text_column(html: Column, paths: Column) -> Column:
    @arrow_udf("struct<text: string, path: string, by_consensus: boolean>")
    def main_text_udf(pages: pa.Array, winners: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_extract_page, iter_utf8_bytes(pages), winners.to_pylist())),
            _EXTRACTION_TYPE,
        )

    return main_text_udf(html, paths)


def _extract_page(
    page: bytes, winners: list[str] | None
) -> tuple[str, str | None, bool]:
    outline = PageOutline(page.decode(errors="replace"))
    consensus_path = next(filter(outline.find, winners or ()), None)
    path = consensus_path or outline.best_path()
    return (
        outline.text_of(outline.find(path)) if path else "",
        path,
        consensus_path is not None,
    )
