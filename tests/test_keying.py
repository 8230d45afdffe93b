from datetime import date

import pytest

from hazeline.operators.cleaning import (
    find_band_columns,
    build_batched_readings,
    line_readings,
    unpivot_bands,
)
from hazeline.operators.keying import (
    expand_facts,
    assign_surrogate_keys,
    recover_registry,
)
from tests.builders import (
    make_df,
    lines,
    make_reading,
    make_star_tables,
    collect_sorted,
    values,
)


def key(spark, readings, batch_size=2, **options):
    return assign_surrogate_keys(
        build_batched_readings(lines(spark, readings), batch_size),
        borders=None,
        **options
    )


def test_band_columns_must_match_name_pattern_exactly(spark):
    schema = "aod_870nm string, n_aod_440nm string, aod_empty string, aod_500nm_std string, aod_2130nm string"
    assert find_band_columns(make_df(spark, schema, [])) == {
        "aod_870nm": 870.0,
        "aod_2130nm": 2130.0,
    }


def test_accepts_missing_columns_and_iso_dates(spark):
    sparse_df = make_df(
        spark,
        "line_no bigint, obs_date string, aod_500nm double",
        [(1, "2020-06-01", -0.5)],
    )
    long_df = unpivot_bands(line_readings(sparse_df))
    assert collect_sorted(
        long_df, "obs_date", "site_name", "particle_type", "aod_value"
    ) == [(date(2020, 6, 1), None, None, 0.0)]
    assert unpivot_bands(line_readings(sparse_df.drop("aod_500nm"))).isEmpty()


def test_rejects_zero_batch_size(spark):
    with pytest.raises(ValueError, match="at least one row"):
        build_batched_readings(lines(spark, [make_reading()]), 0)


def test_surrogate_keys_are_ordered_by_first_batch_then_natural_key(spark):
    keyed = key(spark, [make_reading(name) for name in ("C", "B", None, "A", "B")])
    assert collect_sorted(keyed.new_members["dim_site"], "id_site", "site_name") == [
        (1, "B"),
        (2, "C"),
        (3, "A"),
        (4, None),
    ]


def test_fact_ids_are_ordered_by_batch_then_column_position_then_line(spark):
    facts_df = expand_facts(
        key(spark, [make_reading(), make_reading(), make_reading(aod_870nm="-999")])
    )
    assert collect_sorted(
        facts_df, "fact_id", "line_no", "dim_wavelength.wavelength_nm", "id_wavelength"
    ) == [
        (1, 0, 870, 2),
        (2, 10, 870, 2),
        (3, 0, 440, 1),
        (4, 10, 440, 1),
        (5, 20, 440, 1),
    ]


def test_line_without_aod_counts_toward_batch_size_but_adds_no_dimension_row(spark):
    no_aod_reading = make_reading(
        "Ghost", "02:06:2020", aod_870nm="n/a", aod_440nm=None
    )
    keyed = key(spark, [no_aod_reading, no_aod_reading, make_reading(day="31:02:2020")])
    assert collect_sorted(
        keyed.new_members["dim_date"], "id_date", "obs_date", "first_batch"
    ) == [(1, None, 1)]
    assert values(keyed.new_members["dim_site"], "site_name") == ["Alpha"]


def test_site_key_is_assigned_from_first_batch_with_valid_coordinates(spark):
    invalid = make_reading(latitude="95", longitude="200")
    keyed = key(
        spark,
        [
            invalid,
            invalid,
            invalid,
            make_reading(latitude="120", longitude="30"),
            make_reading(latitude="1"),
            invalid,
        ],
    )
    assert collect_sorted(
        keyed.new_members["dim_site"], "latitude", "longitude", "first_batch"
    ) == [(30, 120, 1)]
    assert collect_sorted(
        expand_facts(keyed).select("batch_id", "id_site").distinct()
    ) == [(0, None), (1, 1), (2, 1)]


def test_surrogate_keys_continue_from_existing_star_schema(spark):
    existing_tables = make_star_tables(
        spark,
        fact_aod=[{"fact_id": 40, "id_date": 9, "id_site": 2, "id_wavelength": 1}],
        dim_site=[
            (5, "Alpha", 1.0, 1.0),
            (3, "Alpha", 2.0, 2.0),
            (3, "Alpha", 2.0, 2.0),
        ],
        dim_wavelength=[(1, 440.0)],
    )
    keyed = key(
        spark,
        [make_reading(latitude=None), make_reading("Beta")],
        registry=recover_registry(existing_tables),
    )
    assert collect_sorted(
        expand_facts(keyed), "fact_id", "id_date", "id_site", "id_wavelength"
    ) == [
        (41, 10, 3, 2),
        (42, 10, 6, 2),
        (43, 10, 3, 1),
        (44, 10, 6, 1),
    ]
