"""Facet values and range bounds that populate the dashboard filters."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hazeline.analytics.star import Star
from hazeline.operators.numbering import number_rows

TEXT_FACETS = ("particle_group", "country", "continent", "site_name")
# Facets are grouped by source table, so each group needs only one scan of a single fact table column.
LIVE_FACETS = (
    ("particle_group",),
    ("country", "continent", "site_name"),
    ("obs_year",),
    ("wavelength_nm",),
)
FINE_FACETS = (("site_name",), ("obs_year",))


def facet_values(
    star: Star, by_table: Sequence[tuple[str, ...]] = LIVE_FACETS
) -> DataFrame:
    """Return the distinct facet values that occur in the facts, numbered in ascending order within each facet."""
    distinct_values = reduce(
        DataFrame.union, (_distinct_facet_values(star, facets) for facets in by_table)
    ).distinct()
    numbered = number_rows(
        distinct_values.orderBy("facet", "number_value", "text_value"), "place"
    ).rows
    facet_offsets = numbered.groupBy("facet").agg(expr("min(place) AS first_place"))
    return numbered.join(broadcast(facet_offsets), "facet").selectExpr(
        "facet", "place - first_place + 1 AS sort_pos", "text_value", "number_value"
    )


def facet_bounds(star: Star) -> DataFrame:
    """Return one row with the min and max date, year and AOD, plus AOD slider bounds rounded outward to 2 decimals."""
    return (
        star.rows("obs_date", "obs_year", "aod_value")
        .selectExpr(
            "min(obs_date) AS min_date",
            "max(obs_date) AS max_date",
            "min(obs_year) AS min_year",
            "max(obs_year) AS max_year",
            "min(aod_value) AS min_aod",
            "max(aod_value) AS max_aod",
        )
        .selectExpr(
            "*",
            "floor(min_aod * 100) / 100D AS slider_min",
            "ceil(max_aod * 100) / 100D AS slider_max",
        )
    )


def _distinct_facet_values(star: Star, facets: tuple[str, ...]) -> DataFrame:
    stack_args = ", ".join(
        (
            f"'{facet}', {facet}, double(NULL)"
            if facet in TEXT_FACETS
            else f"'{facet}', string(NULL), double({facet})"
        )
        for facet in facets
    )
    return (
        star.tallies(facets)
        .select(*facets)
        .distinct()
        .selectExpr(
            f"stack({len(facets)}, {stack_args}) AS (facet, text_value, number_value)"
        )
        .where("text_value IS NOT NULL OR number_value IS NOT NULL")
    )
