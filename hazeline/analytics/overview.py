"""AOD by time, wavelength and location, for the live dashboard panels that do not require weather data.

Each reading produces one fact per wavelength, so every mean weights a reading by its number of measured bands.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, expr, inline, lit, row_number, struct

from hazeline.analytics.star import Star, all_not_null, mean, n_obs, subtotal_aggregates
from hazeline.functions.bins import Bins
from hazeline.functions.dates import GRAIN_FORMATS, time_key
from hazeline.operators.quantiles import box_summary
from hazeline.operators.sampling import sample_per_group

HISTOGRAM_BINS = 40
SCATTER_POINTS = 2000
STATION_COLUMNS = ("site_name", "latitude", "longitude", "country", "continent")

_KPI_MEASURES = ("aod_value", "angstrom_exponent")


def kpis(star: Star) -> DataFrame:
    """Return one row with the fact count, mean AOD, mean Angstrom exponent and distinct station name count."""
    return star.tallies(["site_name"], _KPI_MEASURES).agg(*_kpi_columns())


def compute_kpis_by_enrichment(star: Star) -> DataFrame:
    """Compute `kpis` for the 'all', 'enriched' and 'not_enriched' selections in a single pass."""
    selections_expr = "array('all', CASE is_enriched WHEN 1 THEN 'enriched' WHEN 0 THEN 'not_enriched' END)"
    site_subtotals = (
        star.tallies(["site_name", "is_enriched"], _KPI_MEASURES)
        .groupBy("site_name", "is_enriched")
        .agg(*subtotal_aggregates(_KPI_MEASURES))
        .selectExpr("*", f"explode(array_compact({selections_expr})) AS selection")
    )
    placeholder_rows = site_subtotals.sparkSession.sql(
        "SELECT explode(array('all', 'enriched', 'not_enriched')) AS selection"
    )
    return (
        site_subtotals.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("selection")
        .agg(*_kpi_columns())
    )


def time_series(star: Star, grains: Sequence[str] = tuple(GRAIN_FORMATS)) -> DataFrame:
    """Compute mean AOD per particle group by day, month or year. Coarser grains are rolled up from daily totals."""
    period_structs = [
        struct(
            lit(grain).alias("grain"),
            time_key(col("obs_date"), grain).alias("time_key"),
        )
        for grain in grains
    ]
    # Each window partition has at most one row per calendar day, regardless of the number of facts.
    series_window = Window.partitionBy("grain", "particle_group").orderBy("time_key")
    return (
        star.tallies(["obs_date", "particle_group"], ["aod_value"])
        .where("obs_date IS NOT NULL")
        .groupBy("obs_date", "particle_group")
        .agg(*subtotal_aggregates(["aod_value"]))
        .select("*", inline(array(*period_structs)))
        .groupBy("grain", "time_key", "particle_group")
        .agg(n_obs(), mean("aod_value", "aod_mean"))
        .withColumn("sort_pos", row_number().over(series_window).cast("bigint"))
    )


def histogram(star: Star, n_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count facts per particle group in equal-width AOD bins shared by all groups. Empty bins are omitted."""
    facts = star.rows("particle_group", "aod_value").where("aod_value IS NOT NULL")
    bins = Bins(
        *facts.selectExpr(
            "coalesce(min(aod_value), 0)", "coalesce(max(aod_value), 0)"
        ).first(),
        n_bins,
    )
    bin_no = col("bin_no")
    return (
        facts.groupBy("particle_group", bins.number(col("aod_value")).alias("bin_no"))
        .agg(expr("count(*) AS n_obs"))
        .withColumns(
            {"bin_low": bins.lower_edge(bin_no), "bin_high": bins.upper_edge(bin_no)}
        )
        .select("particle_group", "bin_no", "bin_low", "bin_high", "n_obs")
    )


def box_stats(star: Star) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of AOD per particle group."""
    return box_summary(
        star.rows("particle_group", "aod_value"), ["particle_group"], "aod_value"
    )


def compute_spectral_profile(star: Star) -> DataFrame:
    """Compute mean AOD per wavelength and particle group."""
    return star.means(["wavelength_nm", "particle_group"], aod_mean="aod_value")


def site_means(star: Star) -> DataFrame:
    """Compute mean AOD and Angstrom exponent for each station with a non-null name and country."""
    return star.means(
        STATION_COLUMNS, aod_mean="aod_value", angstrom_mean="angstrom_exponent"
    )


def compute_country_means(star: Star) -> DataFrame:
    """Compute mean AOD per country, averaging over facts rather than stations."""
    return star.means(["country"], aod_mean="aod_value")


def compute_continent_group_means(star: Star) -> DataFrame:
    """Compute mean AOD per continent and particle group."""
    return star.means(["continent", "particle_group"], aod_mean="aod_value")


def group_summary(star: Star) -> DataFrame:
    """Compute AOD count, mean and sample stddev per particle group and continent, including the null continent."""
    group_keys = ["particle_group", "continent"]
    station_stats = star.partials(
        group_keys,
        expr("count(aod_value) AS n"),
        expr("avg(aod_value) AS mean"),
        expr("var_pop(aod_value) AS variance"),
    )
    sum_sq_within = "sum(n * variance)"
    sum_sq_between = "IF(max(mean) - min(mean) > 1e-12, sum(n * mean * mean) - pow(sum(n * mean), 2) / sum(n), 0)"
    return station_stats.groupBy(*group_keys).agg(
        expr("sum(n) AS n_obs"),
        expr("try_divide(sum(n * mean), sum(n)) AS aod_mean"),
        expr(
            f"sqrt(try_divide({sum_sq_within} + greatest({sum_sq_between}, 0), sum(n) - 1)) AS aod_std"
        ),
    )


def scatter_pairs(
    star: Star,
    required_columns: Mapping[str, Sequence[str]],
    label_columns: Sequence[str],
) -> DataFrame:
    """Unpivot facts into scatter points of AOD vs. other variables, with `label_columns` for coloring or labeling.

    `required_columns` maps each x variable to the other columns that must also be non-null for a point to be emitted.
    """
    input_columns = [
        name
        for x_name, required in required_columns.items()
        for name in (x_name, *required)
    ]
    stack_args = ", ".join(
        f"'{name}', IF({all_not_null(required)}, {name}, NULL)"
        for name, required in required_columns.items()
    )
    return (
        star.rows(
            *dict.fromkeys(["fact_id", "aod_value", *label_columns, *input_columns])
        )
        .selectExpr(
            "fact_id",
            f"stack({len(required_columns)}, {stack_args}) AS (x_name, x_value)",
            "aod_value",
            *label_columns,
        )
        .where("x_value IS NOT NULL")
    )


def scatter_sample(star: Star, size: int = SCATTER_POINTS) -> DataFrame:
    """Return a deterministic uniform sample of distinct AOD vs. Angstrom exponent points per particle group."""
    points = star.rows("particle_group", "fact_id", "angstrom_exponent", "aod_value")
    return sample_per_group(
        points.where("angstrom_exponent IS NOT NULL"),
        "particle_group",
        size,
        "n_points",
    )


def _kpi_columns() -> list[Column]:
    return [
        n_obs(),
        mean("aod_value", "aod_mean"),
        mean("angstrom_exponent", "angstrom_mean"),
        expr("count(DISTINCT site_name) AS n_sites"),
    ]
