"""Test named queries against hand-calculated expected results on small synthetic tables."""

import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from hazeline.plans import (
    dashboard,
    fine,
    insights,
    observations,
    quality,
    streams,
    warehouse,
    weather,
)
from hazeline.plans.messages import message_record_dedup
from hazeline.schemas import DIMENSIONS, ENRICHED_FACT
from tests.builders import (
    END,
    JUNE_FIRST,
    make_extract_row,
    make_june_archive,
    lines,
    messages,
    make_reading,
    make_star_tables,
    collect_sorted,
    make_weather_row,
)

JAN_15, JAN_20, FEB_1, NEXT_JAN, UNUSED = DAYS = (
    *(date(2020, 1, 15), date(2020, 1, 20), date(2020, 2, 1)),
    *(date(2021, 1, 10), date(1999, 5, 5)),
)
DATES = [
    (n, day, day.year, day.month, day.day, day.timetuple().tm_yday)
    for n, day in enumerate(DAYS, 1)
] + [(6,)]
ALPHA_SITE = (1, "Alpha", 1.0, 1.0, 500.0, "Aland", "Terra")
SITES = [
    *[ALPHA_SITE] * 2,
    (2, "beta", 2.0, 2.0, 501.0, "Aland", "Terra"),
    (3, "Buoy", 3.0, 3.0, 0.0, None, None),
    (4, "Alpha", 4.0, 4.0, 900.0, "Éire", "Mare"),
    (5, "Unused", 5.0, 5.0, 0.0, "Zland", "Terra"),
]
WAVELENGTHS = [(1, 440.0), (2, 1020.0), (3, 440.0), (4, 500.0)]
WEATHER = [
    (1, JAN_15, 1.0, 1.0, 10.0),
    (2, JAN_20, 2.0, 2.0, 20.0),
    (3, FEB_1, 1.0, 1.0, 40.0),
    (4, FEB_1, 3.0, 3.0),
]
MEMBERS = {
    "dim_date": DATES,
    "dim_site": SITES,
    "dim_wavelength": WAVELENGTHS,
    "dim_weather": WEATHER,
}
# Columns: fact ID, date key, wavelength key, site key, time, particle type, AOD, precipitable water,
# Angstrom exponent, weather key and enrichment flag.
FACTS = [
    *[(1, 1, 1, 1, None, "fine", 0.1, 1.0, 2.0, 1, 1)] * 2,
    (2, 2, 3, 2, None, "fine", 0.7, None, 1.5, 2, 1),
    (3, 3, 2, 1, None, "fine", 0.3, 4.0, None, 3, 1),
    (4, 3, 1, 3, None, "fine", 0.5, None, None, 4, 1),
    (5, 4, 2, 4, None, "COARSE ", 1.234, None, 0.5, None, 0),
    (6, 6, None, 4, None, "Ultrafine", 0.016, None, None, 99, 1),
    (7, 99, 2, None, None, None, 0.25, -1.0, -1.0, None, 0),
]


def write_tables(folder, **tables):
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def round_rows(rows):
    return {
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    }


def assert_rows(result_df, expected, *columns):
    actual = collect_sorted(result_df, *columns)
    assert round_rows(actual) == round_rows(expected) and len(actual) == len(expected)


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("star"),
        **make_star_tables(spark, fact_aod=FACTS, **MEMBERS),
    )
    return lambda query: query(spark, folder)


EXPECTED_RESULTS = {
    # January's mean is computed over its three fact rows (0.3), not over its two daily means (0.4).
    dashboard.aod_time_series: [
        ("day", "2020-01-15", "Fine", 2, 0.1, 1),
        ("day", "2020-01-20", "Fine", 1, 0.7, 2),
        ("day", "2020-02-01", "Fine", 2, 0.4, 3),
        ("month", "2020-01", "Fine", 3, 0.3, 1),
        ("month", "2020-02", "Fine", 2, 0.4, 2),
        ("year", "2020", "Fine", 5, 0.34, 1),
        ("day", "2021-01-10", "Coarse", 1, 1.234, 1),
        ("month", "2021-01", "Coarse", 1, 1.234, 1),
        ("year", "2021", "Coarse", 1, 1.234, 1),
    ],
    # Alpha has two site IDs but is counted once in the distinct site count.
    dashboard.aod_kpis: [
        ("all", 8, 0.4, 1.0, 3),
        ("enriched", 6, 0.286, 5.5 / 3, 3),
        ("not_enriched", 2, 0.742, -0.25, 1),
    ],
    dashboard.facet_values: [
        *(
            ("particle_group", n, name, None)
            for n, name in enumerate(["Coarse", "Fine", "Other"], 1)
        ),
        *(("country", n, name, None) for n, name in enumerate(["Aland", "Éire"], 1)),
        *(("continent", n, name, None) for n, name in enumerate(["Mare", "Terra"], 1)),
        *(
            ("site_name", n, name, None)
            for n, name in enumerate(["Alpha", "Buoy", "beta"], 1)
        ),
        *(("obs_year", n, None, year) for n, year in enumerate([2020, 2021], 1)),
        *(("wavelength_nm", n, None, nm) for n, nm in enumerate([440, 1020], 1)),
    ],
    dashboard.facet_bounds: [(JAN_15, NEXT_JAN, 2020, 2021, 0.016, 1.234, 0.01, 1.24)],
    dashboard.spectral_profile: [
        (440, "Fine", 4, 0.35),
        (1020, "Fine", 1, 0.3),
        (1020, "Coarse", 1, 1.234),
        (1020, "Other", 1, 0.25),
    ],
    dashboard.aod_scatter_pairs: [
        *[("angstrom_exponent", 1, 2.0, 0.1, "Fine", "Alpha", "Aland")] * 2,
        ("angstrom_exponent", 2, 1.5, 0.7, "Fine", "beta", "Aland"),
        ("angstrom_exponent", 5, 0.5, 1.234, "Coarse", "Alpha", "Éire"),
        ("angstrom_exponent", 7, -1.0, 0.25, "Other", None, None),
        *[("temperature_2m_mean", 1, 10.0, 0.1, "Fine", "Alpha", "Aland")] * 2,
        ("temperature_2m_mean", 2, 20.0, 0.7, "Fine", "beta", "Aland"),
        ("temperature_2m_mean", 3, 40.0, 0.3, "Fine", "Alpha", "Aland"),
    ],
    dashboard.country_means: [("Aland", 4, 0.3), ("Éire", 2, 0.625)],
    dashboard.continent_group_means: [
        ("Terra", "Fine", 4, 0.3),
        ("Mare", "Fine", 1, 0.016),
        ("Mare", "Coarse", 1, 1.234),
    ],
    # The 90th percentile of 0.1, 0.1, 0.3, 0.5 and 0.7 is interpolated at zero-based index 3.6.
    fine.fine_kpis: [(5, 3, 0.34, 0.62)],
    fine.fine_daily_means: [(JAN_15, 2, 0.1), (JAN_20, 1, 0.7), (FEB_1, 2, 0.4)],
    fine.fine_site_profile: [
        ("Alpha", 1, 1, 3, 0.5 / 3, 2.0, 20.0, *[None] * 5),
        ("beta", 2, 2, 1, 0.7, None, 20.0, *[None] * 5),
        ("Buoy", 3, 3, 1, 0.5, *[None] * 7),
    ],
    # Site beta exceeds the elevation limit by one metre, and Buoy has only null measures.
    fine.fine_selection_pairs: [
        *[
            (1, "precipitable_water", 1.0, 0.1, 2020, "Alpha"),
            (1, "angstrom_exponent", 2.0, 0.1, 2020, "Alpha"),
        ]
        * 2,
        *[(1, "temperature_2m_mean", 10.0, 0.1, 2020, "Alpha")] * 2,
        (3, "precipitable_water", 4.0, 0.3, 2020, "Alpha"),
        (3, "temperature_2m_mean", 40.0, 0.3, 2020, "Alpha"),
    ],
    insights.dominant_particle_type: [
        ("site", "Alpha", 4, 1, 0, 0.8, "Fine"),
        ("site", "beta", 1, 0, 0, 1.0, "Fine"),
        ("site", "Buoy", 1, 0, 0, 1.0, "Fine"),
        ("continent", "Terra", 4, 0, 0, 1.0, "Fine"),
        ("continent", "Mare", 1, 1, 0, 0.5, None),
    ],
    # January and February tie at 0.3, so the earlier month ranks first.
    insights.seasonal_cycle: [
        ("Terra", "Fine", 1, 3, 0.3, 1.0, 1),
        ("Terra", "Fine", 2, 1, 0.3, 1.0, 2),
        ("Mare", "Coarse", 1, 1, 1.234, 1.0, 1),
    ],
    # An increase of 0.2 in one month gives a slope of 2.4 per year.
    insights.site_aod_trend: [("Alpha", "Fine", 2, "2020-01", "2020-02", 2.4)],
    # Alpha is the only site in its third month, so it matches the network baseline. Uppercase sorts before lowercase.
    insights.aod_hotspots: [
        ("Buoy", 1, 1, 1.0, 0.5, 1),
        ("beta", 1, 1, 1.0, 0.7, 2),
        ("Alpha", 3, 0, 0.0, 0.4335, 3),
    ],
    weather.weather_uncached_keys: [(NEXT_JAN, 4.0, 4.0, 1, 5)],
    warehouse.warehouse_key_integrity: [
        ("dim_date", 0, 1, 7, 1, 1, 0),
        ("dim_site", 1, 0, 7, 0, 1, 1),
        ("dim_wavelength", 1, 0, 7, 0, 1, 0),
        ("dim_weather", 2, 1, 5, 1, 0, 0),
    ],
    streams.stream_country_kpis: [
        ("Aland", 4, 4, 2, 0.3, 5.5 / 3, FEB_1),
        ("Éire", 2, 1, 1, 0.625, 0.5, NEXT_JAN),
        (None, 2, 1, 1, 0.375, -1.0, FEB_1),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_returns_expected_rows(ask, query):
    assert_rows(ask(query), EXPECTED_RESULTS[query])


def test_site_climate_excludes_null_measures(ask):
    expected = [("Alpha", "AOD", 0.5 / 3, 3), ("beta", "AOD", 0.7, 1)]
    expected += [
        ("Alpha", "temperature_2m_mean", 20.0, 3),
        ("beta", "temperature_2m_mean", 20.0, 1),
    ]
    assert_rows(
        ask(dashboard.site_climate_long),
        expected,
        "site_name",
        "metric",
        "mean_value",
        "n_obs",
    )


def test_quality_audit_counts_all_stored_rows(ask):
    audit_df = ask(quality.warehouse_quality_audit).cache()
    failures = [
        *(
            ("fact_aod", name, "not_null", 8, 1)
            for name in ("id_wavelength", "id_site")
        ),
        ("fact_aod", "id_weather", "not_null", 8, 2),
        ("fact_aod", "precipitable_water", "not_null", 8, 4),
        ("fact_aod", "fact_id", "unique", 8, 2),
        ("fact_aod", "precipitable_water", "between", 4, 1),
        ("fact_aod", "angstrom_exponent", "between", 5, 1),
        ("fact_aod", "particle_type", "in_set", 7, 2),
        ("dim_site", "id_site", "unique", 6, 2),
        *(("dim_site", name, "not_null", 6, 1) for name in ("country", "continent")),
    ]
    assert audit_df.count() == 64
    assert_rows(
        audit_df.where("NOT success AND table_name IN ('fact_aod', 'dim_site')").drop(
            "success"
        ),
        failures,
    )


def test_seasonal_index_is_weighted_by_fact_count_and_null_for_zero_aod(
    spark, tmp_path
):
    facts = [
        (1, id_date, 1, 1, None, "fine", aod)
        for id_date, aod in [(1, 0.1), (2, 0.1), (4, 0.1), (3, 0.5)]
    ]
    tables = make_star_tables(
        spark, fact_aod=[*facts, (2, 1, 1, 1, None, "coarse", 0.0)], **MEMBERS
    )
    cycle_df = insights.seasonal_cycle(spark, write_tables(tmp_path, **tables))
    expected = [("Fine", 1, 0.5, 2), ("Fine", 2, 2.5, 1), ("Coarse", 1, None, 1)]
    assert_rows(
        cycle_df, expected, "particle_group", "month_no", "seasonal_index", "peak_rank"
    )


def test_outliers_use_iqr_bounds_per_aod_level(spark, tmp_path):
    # The nine low-AOD facts have Q1 = 10 and Q3 = 12, so the IQR bounds are 7 and 15. Only the last fact is high-AOD.
    water_values = [6.9, 7.0, 10.0, 11.0, 11.0, 11.0, 12.0, 15.0, 15.1, 99.0]
    facts = [
        (n, 1, 1, 1, None, "fine", n / 10, water, None, 1, 1)
        for n, water in enumerate(water_values)
    ]
    folder = write_tables(
        tmp_path, **make_star_tables(spark, fact_aod=facts, **MEMBERS)
    )
    expected = [
        (0, "low", "precipitable_water", 6.9, "below"),
        (8, "low", "precipitable_water", 15.1, "above"),
    ]
    assert_rows(fine.high_low_outliers(spark, folder), expected)


def test_column_profile_coordinate_repair_and_monthly_means_from_raw_observations(
    spark, tmp_path
):
    readings = [
        make_reading(aod_440nm=" 5e-1 ", aod_870nm="-999.000"),
        make_reading(day="2:6:2020", aod_440nm="-0.2", aod_870nm="NaN"),
        make_reading(
            "-999", aod_440nm="", aod_870nm=None, latitude="100", longitude="-20"
        ),
        make_reading(
            "Far",
            "31:06:2020",
            aod_440nm="0.9",
            aod_870nm="n/a",
            latitude="100",
            longitude="91",
        ),
        make_reading(
            "Far",
            "01:07:2020",
            aod_440nm="0.4",
            aod_870nm="-999",
            latitude="-999",
            angstrom_exponent="1.0",
        ),
    ]
    folder = write_tables(tmp_path, observations=lines(spark, readings))
    profile_df = observations.observation_column_profile(spark, folder).where(
        "column_name LIKE 'aod%'"
    )
    assert_rows(
        profile_df,
        [
            ("aod_440nm", 1, 0, 4, 1, -0.2, 0.9, 0.4),
            ("aod_870nm", 3, 2, 0, 0, None, None, None),
        ],
    )
    expected_coordinates = [
        ("Alpha", 5, 5, "kept", 5, 5, 2),
        (None, 100, -20, "swapped", -20, 100, 1),
        ("Far", 100, 91, "dropped", None, None, 1),
        ("Far", None, 5, "dropped", None, None, 1),
    ]
    assert_rows(
        observations.site_coordinate_repair(spark, folder), expected_coordinates
    )
    expected_monthly_means = [
        ("2020-06", "Fine", 2, 0.25),
        ("2020-07", "Coarse", 1, 0.4),
    ]
    assert_rows(streams.stream_monthly_aod(spark, folder), expected_monthly_means)


def test_dimension_member_is_new_in_first_referencing_batch(spark, tmp_path):
    readings = [make_reading("Zeta")] * 99 + [
        make_reading("Beta", aod_440nm=None),
        make_reading("Alpha", "no date", aod_870nm=None),
    ]
    members_df = observations.batch_dimension_members(
        spark, write_tables(tmp_path, observations=lines(spark, readings))
    )
    expected = [
        *[
            (0, "dim_date", 1, 199, True),
            (0, "dim_site", 1, 1, True),
            (0, "dim_site", 2, 198, True),
        ],
        *[(0, "dim_wavelength", 1, 99, True), (0, "dim_wavelength", 2, 100, True)],
        *[
            (1, "dim_date", 2, 1, True),
            (1, "dim_site", 3, 1, True),
            (1, "dim_wavelength", 1, 1, False),
        ],
    ]
    assert_rows(members_df, expected)


def test_redelivered_batch_is_enriched_without_new_lookups(spark, tmp_path):
    batch = {
        "type": "clean_batch",
        "fact": [{"id_date": id_date, "id_site": 1} for id_date in (1, 1, 2, 3)],
        "dim_date": [
            {"id_date": 1, "obs_date": "2020-06-01"},
            {"id_date": 2, "obs_date": "2020-06-20"},
        ],
        "dim_site": [{"id_site": 1, "latitude": 5.0000004, "longitude": 5}],
    }
    messages_df = messages(spark, batch, batch, END, batch)
    folder = write_tables(
        tmp_path,
        clean_messages=messages_df,
        weather_archive=make_june_archive(spark).table,
    )
    assert_rows(
        weather.enrichment_coverage(spark, folder),
        [(1, 4, 2, 2, 2, 1), (2, 4, 2, 2, 0, 0)],
    )


def test_dedup_counts_and_quality_failures_for_enriched_batches(spark, tmp_path):
    row = (
        make_extract_row()
        | make_weather_row(JUNE_FIRST)
        | {"obs_date": "2020-06-01", "id_weather": 1, "is_enriched": 1}
    )
    fact = {name: row[name] for name in ENRICHED_FACT.names}
    valid_dims = {
        dimension.name: [{name: row[name] for name in dimension.columns}]
        for dimension in DIMENSIONS
    }
    approved = valid_dims | {
        "type": "enriched_batch",
        "fact": [fact, fact | {"fact_id": 1.0}, fact | {"aod_value": 0.4}],
    }
    empty_sites = [{}, {"site_name": None}, {"site_name": math.nan}]
    rejected = {
        "type": "enriched_batch",
        "fact": [fact] * 2,
        "dim_site": empty_sites,
        "dim_date": [{}],
    }
    folder = write_tables(
        tmp_path,
        enriched_messages=messages(
            spark, approved, rejected, {"type": "end"}, approved
        ),
    )

    expected_counts = [
        (1, "fact", 3, 2),
        *((1, dimension.name, 1, 1) for dimension in DIMENSIONS),
        (2, "fact", 2, 1),
    ]
    expected_counts += [
        (2, "dim_site", 3, 1),
        (2, "dim_date", 1, 1),
        (2, "dim_wavelength", 0, 0),
        (2, "dim_weather", 0, 0),
    ]
    assert_rows(message_record_dedup(spark, folder), expected_counts)
    summary_df = quality.quality_failure_summary(spark, folder).where(
        "column_name IN ('fact_id', 'site_name')"
    )
    expected = [
        ("fact", "fact_id", "unique", 2, 2, 1, 5),
        ("fact", "fact_id", "not_null", 2, 0, 0, 0),
        ("dim_site", "site_name", "not_null", 2, 1, 1, 3),
        ("dim_site", "site_name", "not_blank", 2, 0, 0, 0),
    ]
    assert_rows(summary_df, expected)
