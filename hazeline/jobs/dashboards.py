"""Refresh the tables behind the two dashboards.

A refresh joins and filters the warehouse once, computes every panel from that selection, and commits them
atomically, so that users never see a mix of panels from different refreshes.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hazeline.analytics import climate, facets, fine, overview
from hazeline.analytics.selection import (
    FINE_YEARS,
    DEFAULT_SELECTION,
    Selection,
    select_fine,
)
from hazeline.analytics.star import VIEW_COLUMNS, Star, mean, n_obs, subtotal_aggregates
from hazeline.runtime.concurrency import run_concurrently
from hazeline.runtime.scratch import scratch_scope
from hazeline.runtime.sizing import repartition_if_small
from hazeline.schemas import CLIMATE_MEASURES
from hazeline.sources.csv_files import read_csv, write_csv
from hazeline.sources.store import Changes, TableStore

PANELS_TABLE = "panels"
# Commit metadata key for the path of the latest refresh's CSV export.
EXPORT_NAME = "export"

# Optional tables, written on request. Facets ignore the selection, so that users can widen their filters again.
_LIVE_FACET_TABLES = {
    "facet_values": facets.facet_values,
    "facet_bounds": facets.facet_bounds,
}
_LIVE_TABLES = {
    "time_series": overview.time_series,
    "site_means": overview.site_means,
    "scatter_sample": overview.scatter_sample,
}
_LIVE_CLIMATE_TABLES = {
    "site_climate": climate.site_climate_long,
    "monthly_climate": climate.monthly_climate,
    "climate_pairs": climate.climate_pairs,
}
_FINE_FACET_TABLES = {
    "facet_values": lambda star: facets.facet_values(
        select_fine(star), facets.FINE_FACETS
    )
}
_FINE_TABLES = {
    "monthly_series": fine.monthly_resample,
    "scatter_pairs": fine.variable_pairs,
    "high_low_outliers": fine.high_low_outliers,
    "high_aod_episodes": fine.high_aod_episodes,
}
LIVE_EXTRAS = (*_LIVE_FACET_TABLES, *_LIVE_TABLES, *_LIVE_CLIMATE_TABLES)
FINE_EXTRAS = (*_FINE_FACET_TABLES, *_FINE_TABLES)


def export_selection(star: Star, selection: Selection, csv_path: str) -> DataFrame:
    """Write the denormalized view of the selected facts to CSV, then read it back and return it."""
    view_df = _select_for_export(star, selection).view()
    write_csv(view_df, csv_path)
    return read_csv(view_df.sparkSession, csv_path, view_df.schema)


def refresh_live_dashboard(
    star: Star,
    output: TableStore,
    selection: Selection = DEFAULT_SELECTION,
    extra_tables: Sequence[str] = (),
    measures: Sequence[str] = CLIMATE_MEASURES,
    *,
    pruned: Star | None = None,
) -> DataFrame:
    """Write the live dashboard's tables and a CSV export for one selection, and return the panels table.

    The optional climate tables cover the given `measures`. If provided, `pruned` is the same star with the files
    that cannot match the selection pruned out.
    """
    csv_path = output.side_path(EXPORT_NAME)
    with scratch_scope(output.spark):
        selected = _select_for_export(pruned or star, selection).stored(
            *VIEW_COLUMNS, "particle_group", "year_month"
        )
        optional_builders = _bind_builders(_LIVE_FACET_TABLES, star) | _bind_builders(
            _LIVE_TABLES, selected
        )
        optional_builders |= _bind_builders(_LIVE_CLIMATE_TABLES, selected, measures)
        default_builders = {
            PANELS_TABLE: _build_live_panels,
            "indicators": overview.kpis,
            "histogram": overview.histogram,
            "box_summary": overview.box_stats,
            "group_summary": overview.group_summary,
            "correlation_matrix": climate.correlation_matrix,
        }
        builders = _bind_builders(default_builders, selected) | {
            name: optional_builders[name] for name in extra_tables
        }
        tables = run_concurrently(
            output.spark,
            builders | {EXPORT_NAME: lambda: write_csv(selected.view(), csv_path)},
        )
        output.commit(
            Changes(
                replace={name: tables[name] for name in builders},
                notes={EXPORT_NAME: csv_path},
            )
        )
    return output.read(PANELS_TABLE)


def refresh_fine_dashboard(
    star: Star,
    output: TableStore,
    years: tuple[int, int] = FINE_YEARS,
    sites: Sequence[str] | DataFrame | None = None,
    extra_tables: Sequence[str] = (),
    heatmap_axes: tuple[str, str] = fine.HEATMAP_AXES,
    *,
    pruned: Star | None = None,
) -> DataFrame:
    """Write the fine-particle dashboard's tables for the given years and sites, and return the panels table."""
    with scratch_scope(output.spark):
        selected = select_fine(pruned or star, years, sites).stored(
            *(
                "fact_id",
                "obs_date",
                "obs_year",
                "year_month",
                "site_name",
                "latitude",
                "longitude",
            ),
            *("aod_value", "angstrom_exponent", *fine.CONDITIONS),
        )
        threshold = fine.compute_high_aod_threshold(selected)
        optional_builders = _bind_builders(_FINE_FACET_TABLES, star) | _bind_builders(
            _FINE_TABLES, selected
        )
        builders = {
            PANELS_TABLE: lambda: _build_fine_panels(selected, threshold),
            "site_profile": lambda: fine.site_profile(selected),
            "climate_heatmap": lambda: fine.climate_heatmap(selected, *heatmap_axes),
            "high_low_box_summary": lambda: fine.compute_level_box_stats(
                fine.unpivot_conditions_by_level(selected, threshold)
            ),
            **{name: optional_builders[name] for name in extra_tables},
        }
        output.commit(Changes(replace=run_concurrently(output.spark, builders)))
    return output.read(PANELS_TABLE)


def _bind_builders(
    builders: Mapping[str, Callable[..., DataFrame]], *args: object
) -> dict[str, Callable[[], DataFrame]]:
    return {name: partial(builder, *args) for name, builder in builders.items()}


def _select_for_export(star: Star, selection: Selection) -> Star:
    """Apply the selection and repartition small results across all cores, since wide rows are slow to write."""
    selected = selection.apply(star)
    return replace(selected, facts=repartition_if_small(selected.facts))


def _build_live_panels(selected: Star) -> DataFrame:
    """Build the live panels, pre-aggregating by time and by location so that only subtotals are expanded per panel."""
    measures = ["aod_value", "angstrom_exponent", "temperature_2m_mean"]
    time_stack_expr = """stack(3,
        'month', year_month, particle_group,
        'wavelength', string(floor(wavelength_nm)), particle_group,
        'total', 'all', 'All')"""
    location_stack_expr = """stack(3,
        'continent', continent, particle_group,
        'country', country, 'All',
        'site', site_name, 'All')"""

    def build_subtotals(stack_expr: str, *keys: str) -> DataFrame:
        totals_df = (
            selected.tallies(keys, measures)
            .groupBy(*keys)
            .agg(*subtotal_aggregates(measures))
        )
        return totals_df.selectExpr(
            "*", f"{stack_expr} AS (panel, label, series)"
        ).drop(*keys)

    return (
        build_subtotals(
            time_stack_expr, "year_month", "wavelength_nm", "particle_group"
        )
        .union(
            build_subtotals(
                location_stack_expr,
                "continent",
                "country",
                "site_name",
                "particle_group",
            )
        )
        .where("label IS NOT NULL")
        .groupBy("panel", "label", expr("series AS particle_group"))
        .agg(
            n_obs(),
            mean("aod_value", "aod_mean"),
            mean("angstrom_exponent", "angstrom_mean"),
            mean("temperature_2m_mean", "temperature_mean"),
        )
    )


def _build_fine_panels(selected: Star, threshold: float | None) -> DataFrame:
    stack_expr = """stack(5,
        'total', 'all',
        'day', string(obs_date),
        'month', year_month,
        'site', site_name,
        'level', aod_level) AS (panel, label)"""
    site_day_keys = ["obs_date", "year_month", "site_name"]
    measures = ["aod_value", "temperature_2m_mean", "precipitable_water"]
    return (
        selected.tallies([*site_day_keys, "aod_value"], measures)
        .groupBy(*site_day_keys, fine.aod_level(threshold).alias("aod_level"))
        .agg(*subtotal_aggregates(measures))
        .selectExpr("*", stack_expr)
        .where("label IS NOT NULL")
        .groupBy("panel", "label")
        .agg(
            n_obs(),
            expr("count(DISTINCT site_name) AS n_sites"),
            mean("aod_value", "aod_mean"),
            mean("temperature_2m_mean", "temperature_mean"),
            mean("precipitable_water", "water_mean"),
            lit(threshold).cast("double").alias("aod_p90"),
        )
    )
