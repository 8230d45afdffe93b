from datetime import date

import pytest

from hazeline.analytics import climate, fine, models, overview
from hazeline.analytics.selection import DEFAULT_SELECTION, Selection, select_fine
from hazeline.analytics.star import Star
from hazeline.operators.cleaning import line_readings
from hazeline.schemas import DIM_STATIC_WEATHER
from tests.builders import (
    JUNE_FIRST,
    make_extract_row,
    make_df,
    lines,
    make_reading,
    make_star_tables,
    collect_sorted,
    values,
    make_weather_row,
)

DAYS = {1: date(2020, 1, 30), 2: date(2020, 1, 31), 3: date(2020, 3, 1)}


@pytest.fixture(scope="module")
def tables(spark):
    """Star schema with four enriched fine facts at Alpha, one offshore coarse fact, and one with no matching dimension rows."""
    enriched_fields = {"id_weather": 1, "is_enriched": 1}
    return make_star_tables(
        spark,
        fact_aod=[
            make_extract_row(1, id_date=1, aod_value=4.0, **enriched_fields),
            make_extract_row(2, id_date=2, aod_value=4.0, **enriched_fields),
            make_extract_row(3, id_date=2, aod_value=1.0, **enriched_fields),
            make_extract_row(
                4, id_date=3, aod_value=4.0, id_estatic=9, **enriched_fields
            ),
            make_extract_row(5, id_site=2, particle_type="COARSE", is_enriched=0),
            make_extract_row(
                6, id_date=99, id_site=None, id_wavelength=99, is_enriched=0
            ),
        ],
        dim_date=[
            make_extract_row(id_date=date_id, obs_date=day)
            for date_id, day in DAYS.items()
        ],
        dim_site=[make_extract_row(), make_extract_row(), (2, "Buoy", 0.0, 0.0)],
        dim_wavelength=[make_extract_row()],
        dim_weather=[make_weather_row(JUNE_FIRST) | {"id_weather": 1}],
    )


@pytest.fixture(scope="module")
def star(tables):
    return Star.of(tables)


@pytest.mark.parametrize(
    ("selection", "fact_ids"),
    [
        (Selection(), [1, 2, 3, 4, 5, 6]),
        (DEFAULT_SELECTION, [1, 2, 3, 4]),
        (Selection(first_date=DAYS[3]), [1, 2, 3, 4, 5, 6]),
        (Selection(first_date=DAYS[2], last_date=DAYS[3]), [2, 3, 4]),
        (Selection(particle_groups=["Coarse"]), [5]),
        (Selection(wavelengths=[440]), [1, 2, 3, 4, 5]),
        (Selection(countries=["aland"]), []),
        (Selection(continents=["Terra"], aod_range=(0.3, 1.0)), [3]),
        (Selection(enriched=False), [5, 6]),
    ],
)
def test_live_filters(star, selection, fact_ids):
    assert values(selection.apply(star).rows("fact_id"), "fact_id") == fact_ids


@pytest.mark.parametrize(
    ("choices", "n_facts"),
    [
        ({}, 4),
        ({"sites": ["Alpha"]}, 4),
        ({"sites": []}, 0),
        ({"years": (2021, 2024)}, 0),
    ],
)
def test_fine_filters(star, choices, n_facts):
    assert select_fine(star, **choices).rows("fact_id").count() == n_facts


def test_fine_view_supports_static_weather_dimension(spark, tables):
    static_weather_df = make_df(
        spark,
        DIM_STATIC_WEATHER.schema,
        [make_weather_row(date(2020, 6, 7)) | {"id_estatic": 9}],
    )
    fine_star = select_fine(
        Star.of(tables | {"dim_estatic": static_weather_df}, DIM_STATIC_WEATHER)
    )
    assert collect_sorted(
        fine.build_enriched_view(fine_star, "id_estatic"),
        "fact_id",
        "temperature_2m_mean",
    ) == [(4, 7.0)]


def test_offshore_site_is_excluded_from_site_means_but_included_in_summary(star):
    assert values(overview.site_means(star), "site_name") == ["Alpha"]
    assert collect_sorted(overview.group_summary(star)) == [
        ("Coarse", None, 1, 0.3, None),
        ("Fine", "Terra", 4, 3.25, 1.5),
        ("Fine", None, 1, 0.3, None),
    ]


def test_only_resampled_series_includes_empty_months(star):
    assert values(
        climate.monthly_climate(star, ["sunshine_duration"]), "year_month"
    ) == ["2020-01", "2020-03"]
    assert collect_sorted(
        fine.monthly_resample(select_fine(star)), "month_end", "n_obs", "aod_mean"
    ) == [
        (date(2020, 1, 31), 3, 3.0),
        (date(2020, 2, 29), 0, None),
        (date(2020, 3, 31), 1, 4.0),
    ]


def test_day_without_high_aod_ends_episode(star):
    episodes = fine.high_aod_episodes(select_fine(star))
    assert collect_sorted(episodes, "start_date", "end_date", "n_days", "n_obs") == [
        (DAYS[1], DAYS[2], 2, 2),
        (DAYS[3], DAYS[3], 1, 1),
    ]


def test_constant_weather_yields_one_heatmap_cell_and_null_correlations_and_coefficients(
    star,
):
    fine_star = select_fine(star)
    assert collect_sorted(fine.climate_heatmap(fine_star)) == [
        (1, 1, 1.0, 1.0, 4, 3.25)
    ]
    assert collect_sorted(climate.correlation_matrix(star).dropna()) == [
        ("aod_value", "aod_value", 1.0, 4)
    ]
    assert (
        collect_sorted(models.fit_weather_regression(fine_star).drop("term"))
        == [(None, 4, None)] * 7
    )
    with pytest.raises(ValueError, match="different"):
        fine.climate_heatmap(fine_star, "sunshine_duration", "sunshine_duration")


def test_clustering_handles_fewer_sites_than_clusters(spark):
    facts = [
        make_extract_row(id_site=site_id, id_weather=1, aod_value=aod)
        for site_id, aod in enumerate([0.1, 0.1, 0.9])
    ]
    star = Star.of(
        make_star_tables(
            spark,
            fact_aod=facts,
            dim_weather=[make_weather_row(JUNE_FIRST) | {"id_weather": 1}],
        )
    )
    first, second, third = (
        cluster_id
        for _, cluster_id in collect_sorted(
            models.cluster_site_regimes(star), "id_site", "cluster_id"
        )
    )
    assert first == second != third


@pytest.mark.parametrize(
    ("day", "predicted"), [("01:06:2020", "fine"), ("05:06:2020", None)]
)
def test_classifier_handles_single_class_or_empty_training_set(spark, day, predicted):
    unlabeled = make_reading(angstrom_exponent=None, aod_440nm="0", aod_870nm="-0.1")
    readings = line_readings(
        lines(spark, [make_reading(day=day), unlabeled, make_reading(aod_870nm=None)])
    )
    assert collect_sorted(
        models.classify_particles(readings), "line_no", "predicted_type"
    ) == [(0, predicted), (10, predicted)]
