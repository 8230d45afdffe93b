"""Filters for the two dashboards. Each returns a filtered `Star`, so it applies to any downstream query."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from hazeline.analytics.star import Star

FINE_YEARS = (2015, 2024)


@dataclass(frozen=True)
class Selection:
    """Filter settings for the live dashboard.

    Ranges are inclusive, and the date range applies only if both bounds are set. An empty list disables its
    filter; a non-empty list requires an exact match. Facts with a null in a filtered column or in a column listed
    in `present` are dropped. `enriched` keeps only facts with weather data if True, or only those without if False.
    """

    first_date: date | None = None
    last_date: date | None = None
    particle_groups: Sequence[str] = ()
    wavelengths: Sequence[float] = ()
    countries: Sequence[str] = ()
    continents: Sequence[str] = ()
    aod_range: tuple[float, float] | None = None
    enriched: bool | None = None
    present: Sequence[str] = ()

    @property
    def years(self) -> tuple[int, int] | None:
        """The first and last year of the date range, or None if either bound is unset."""
        return (
            (self.first_date.year, self.last_date.year)
            if self.first_date and self.last_date
            else None
        )

    def apply(self, star: Star) -> Star:
        for column in self.present:
            star = star.where(column, isnotnull(column))
        if self.first_date and self.last_date:
            star = star.where(
                "obs_date", col("obs_date").between(self.first_date, self.last_date)
            )
        if self.aod_range:
            star = star.where("aod_value", col("aod_value").between(*self.aod_range))
        allowed_values = {
            "particle_group": self.particle_groups,
            "wavelength_nm": self.wavelengths,
            "country": self.countries,
            "continent": self.continents,
            "is_enriched": () if self.enriched is None else [int(self.enriched)],
        }
        for column, values in allowed_values.items():
            if values:
                star = star.where(column, col(column).isin(*values))
        return star


# The dashboard selects every non-null value by default, which excludes facts with nulls in these columns.
DEFAULT_SELECTION = Selection(
    present=("obs_date", "wavelength_nm", "country", "continent")
)


def select_fine(
    star: Star,
    years: tuple[int, int] = FINE_YEARS,
    sites: Sequence[str] | DataFrame | None = None,
) -> Star:
    """Filter to fine-particle facts in an inclusive year range that have matching date, station and weather rows.

    `sites` is a sequence of station names or a DataFrame with a `site_name` column. None selects every
    station, whereas an empty list selects nothing.
    """
    fine = (
        star.requiring(
            *(
                id_column
                for id_column in star.dimensions
                if id_column != "id_wavelength"
            )
        )
        .where("particle_type", col("particle_type") == "fine")
        .where("obs_year", col("obs_year").between(*years))
    )
    if sites is None:
        return fine
    if isinstance(sites, DataFrame):
        stations = fine.dimensions["id_site"].dropDuplicates(["id_site"])
        matched_stations = stations.join(
            sites.select("site_name").distinct(), "site_name", "left_semi"
        )
        return fine.with_members("id_site", matched_stations)
    return fine.where("site_name", col("site_name").isin(list(sites)))
