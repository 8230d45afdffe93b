from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from hazeline.functions import coordinates, dates, labels, parsing
from hazeline.functions.arrays import count_duplicates, sorted_distinct
from hazeline.functions.bins import Bins
from tests.builders import make_df

INVALID_NUMBERS = (
    "-999",
    "-999.000000",
    "-9.99e2",
    " -999. ",
    "",
    "NaN",
    "inf",
    "1e999",
    "1d",
    "0x1p3",
    "1,5",
    "1\n",
    ".",
)
INVALID_DATES = (
    "31:02:2015",
    "01:13:2015",
    "01:01:15",
    "01:01:20155",
    "01:01:0000",
    " 1:1:2015",
    "2015-01-01",
    None,
)

MAPPINGS = {
    "number": (
        parsing.number,
        "string",
        {"0.25": 0.25, " -3 ": -3.0, "+.5": 0.5, "2.": 2.0, "1.5E-2": 0.015, None: None}
        | dict.fromkeys(INVALID_NUMBERS),
    ),
    "number_of_a_million_digits": (
        parsing.number,
        "string",
        {"0" * 10**6 + "x": None, "0" * 10**6 + "7": 7.0},
    ),
    "text": (
        parsing.text_or_null,
        "string",
        {"-999": None, "-999.0": None, "-999.00": "-999.00", " ": " ", "": ""},
    ),
    "day_month_year": (
        parsing.day_month_year,
        "string",
        {"29:02:2016": date(2016, 2, 29), "1:2:2015": date(2015, 2, 1)}
        | dict.fromkeys(INVALID_DATES),
    ),
    "iso_day": (
        parsing.iso_day,
        "string",
        {
            "2016-02-29": date(2016, 2, 29),
            "2015-02-29": None,
            "2015-2-1": None,
            "2015-02-01T00": None,
        },
    ),
    "particle_type": (
        labels.particle_type,
        "double",
        {1.5: "fine", 1.25: "mixed", 1.0: "coarse", -0.2: "coarse", None: None},
    ),
    "particle_group": (
        labels.particle_group,
        "string",
        {
            "fine-mode": "Fine",
            "COARSE": "Coarse",
            "coarse or fine": "Fine",
            "mixed": "Other",
            None: "Other",
        },
    ),
    "particle_group_spellings": (
        labels.particle_group,
        "string",
        {
            "fine": "Fine",
            "coarse": "Coarse",
            "very\nFiNe": "Fine",
            "FİNE": "Other",
            "coarſe": "Other",
            "": "Other",
        },
    ),
    "spectral_band": (
        labels.spectral_band,
        "double",
        {399: "UV", 400: "VIS", 700: "VIS", 701: "NIR", None: None},
    ),
    "sensitive_aerosol": (
        labels.sensitive_aerosol,
        "double",
        {
            500: "fine-sensitive",
            501: "balanced",
            799: "balanced",
            800: "coarse-sensitive",
            None: None,
        },
    ),
    "clip_aod": (
        labels.clip_aod,
        "double",
        {-0.01: 0.0, 0.0: 0.0, 0.4: 0.4, None: None},
    ),
    "key_coordinate": (
        coordinates.key_coordinate,
        "double",
        {
            20.89958787: 20.899588,
            0.0078125: 0.007812,
            -0.0234375: -0.023438,
            None: None,
        },
    ),
    "bin_number": (
        Bins(1.0, 3.0, 4).number,
        "double",
        {1.0: 1, 1.49: 1, 1.5: 2, 2.99: 4, 3.0: 4},
    ),
    "single_bin": (Bins(2.0, 2.0, 4).number, "double", {2.0: 1}),
}


@pytest.mark.parametrize("name", MAPPINGS)
def test_column_function_returns_expected_values(spark, name):
    column_function, input_type, expected = MAPPINGS[name]
    input_df = make_df(spark, f"given {input_type}", [(value,) for value in expected])
    assert (
        dict(input_df.select("given", column_function(col("given"))).collect())
        == expected
    )


def test_repair_position_fixes_swapped_coordinates_and_nulls_invalid_ones(spark):
    expected = {
        (120, 30): (30, 120),
        (90, 180): (90, 180),
        (95, 100): (None, None),
        (200, 30): (None, None),
        (10, 181): (None, None),
        (10, None): (None, None),
    }
    input_df = make_df(spark, "a double, b double", expected)
    repaired_df = input_df.withColumns(coordinates.repair_position(col("a"), col("b")))
    assert {
        (row.a, row.b): (row.latitude, row.longitude) for row in repaired_df.collect()
    } == expected


def test_measured_at_requires_date_and_valid_time(spark):
    day = date(2016, 2, 29)
    expected = {
        (day, "23:59:59"): datetime(2016, 2, 29, 23, 59, 59),
        (None, "12:00:00"): None,
    }
    expected |= {
        (day, time): None for time in ("24:00:00", "1:00:00", "12:00", "midday", None)
    }
    input_df = make_df(spark, "day date, time string", expected)
    result_df = input_df.withColumn("at", dates.measured_at(col("day"), col("time")))
    assert {(row.day, row.time): row.at for row in result_df.collect()} == expected


def test_calendar_parts_for_leap_day(spark):
    parts = dates.calendar_parts(lit(date(2016, 2, 29)))
    assert tuple(spark.range(1).select(*parts.values()).first()) == (2016, 2, 29, 60)


def test_array_deduplication_and_duplicate_count(spark):
    input_df = make_df(spark, "items array<int>", [([3, None, 1, 3, None, 2, 3],)])
    assert tuple(
        input_df.selectExpr(sorted_distinct("items"), count_duplicates("items")).first()
    ) == ([None, 1, 2, 3], 3)
