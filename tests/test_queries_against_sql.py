"""Check that each named query with a DuckDB reference query returns the same rows as that reference."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.builders import settings
from tests.comparison import assert_same_rows, run_sql

AREAS = (
    "observations",
    "messages",
    "weather",
    "quality",
    "warehouse",
    "streams",
    "dashboard",
    "fine",
    "insights",
)


def _iter_queries_with_sql() -> Iterator[tuple]:
    for area in AREAS:
        queries, statements = (
            vars(importlib.import_module(f"hazeline.plans.{area}{suffix}"))
            for suffix in ("", "_sql")
        )
        for name, query in queries.items():
            if (
                getattr(query, "__module__", None) == queries["__name__"]
                and name.upper() in statements
            ):
                yield name, (query, statements[name.upper()])


QUERIES = {
    name: pair for name, pair in _iter_queries_with_sql() if not name.startswith("_")
}

# Run the edge-case tables with settings that mimic large inputs, and in a non-UTC time zone.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.files.minPartitionNum": "3",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "America/Sao_Paulo",
}


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir", "empty_dir"])
def results(request, spark) -> tuple[str, dict[str, Future]]:
    """Run all queries in a thread pool and return the input directory and their futures, keyed by query name."""
    input_dir = request.getfixturevalue(request.param)

    def run_query(query):
        return query(spark, input_dir).toArrow()

    with settings(
        spark, LARGE_DATA_SETTINGS if request.param == "awkward_dir" else {}
    ), ThreadPoolExecutor(6) as pool:
        return input_dir, {
            name: pool.submit(run_query, query) for name, (query, _) in QUERIES.items()
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(results, name):
    input_dir, futures = results
    assert_same_rows(futures[name].result(), run_sql(QUERIES[name][1], input_dir))
