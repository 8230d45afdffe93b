import pytest

from hazeline.operators import rules
from hazeline.operators.gate import (
    PENDING_WEATHER_TABLE,
    select_rows_to_load,
    validate_extract,
    score_batches,
)
from hazeline.operators.messages import ENRICHED_BATCH, decode
from hazeline.operators.suites import BATCH_SUITES, EXTRACT_RULES
from hazeline.runtime.scratch import materialize
from hazeline.schemas import FINE_EXTRACT, WEATHER, WEATHER_MEASURES, build_schema
from tests.builders import (
    JUNE_FIRST,
    make_extract_row,
    make_df,
    messages,
    collect_sorted,
    values,
    make_weather_row,
)

FACT = make_extract_row() | {
    "obs_date": "2020-06-01",
    "id_weather": 1,
    "is_enriched": 1,
}
# Dimension rows with only an ID. Together they fail enough rules for the batch to be rejected.
KEY_ONLY_DIMENSIONS = {"dim_date": [{"id_date": 1}], "dim_site": [{"id_site": 1}]}


def score_test_batches(spark, *batches):
    payloads = [{"type": "enriched_batch", **tables} for tables in batches]
    return materialize(
        score_batches(decode(messages(spark, *payloads), ENRICHED_BATCH))
    )


def weather(id_weather, temperature):
    overrides = {
        "obs_date": "2020-06-01",
        "id_weather": id_weather,
        "temperature_2m_mean": temperature,
    }
    return make_weather_row(JUNE_FIRST) | overrides


@pytest.mark.parametrize(
    ("rule", "kind", "column", "expected"),
    [
        (rules.not_null("x"), "int", [1, None], (2, 1, False)),
        (rules.not_null("x", 85), "int", [1] * 17 + [None] * 3, (20, 3, True)),
        (rules.not_null("x", 85), "int", [1] * 16 + [None] * 4, (20, 4, False)),
        (rules.unique("x"), "int", [1, 2, 2, 2, None, None], (4, 3, False)),
        (rules.between("x", 1, 12), "int", [0, 1, 12, 13, None], (4, 2, False)),
        (rules.between("x", 0), "double", [0.0, 1e300], (2, 0, True)),
        (rules.between("x", 0), "double", [None], (0, 0, True)),
        (
            rules.in_set("x", ["it's", "UV"]),
            "string",
            ["it's", "uv", "UV ", None],
            (3, 2, False),
        ),
        (
            rules.matches("x", r"\d{2}"),
            "string",
            ["12", "12\n", "123", None],
            (3, 2, False),
        ),
        (
            rules.not_blank("x"),
            "string",
            ["", " \t", "\u00a0", " a", None],
            (4, 3, False),
        ),
    ],
)
def test_rule_results_match_for_table_and_batch_checks(
    spark, rule, kind, column, expected
):
    df = make_df(spark, f"x {kind}", zip(column))
    batch_df = df.selectExpr("1 AS batch_id", "collect_list(struct(x)) AS records")
    batch_results_df = rules.rule_results(
        rules.check_batches(batch_df, {"records": [rule]}), ["records"]
    )
    for results_df in (rules.check_table(df, [rule]), batch_results_df):
        assert collect_sorted(results_df, "n_checked", "n_unexpected", "success") == [
            expected
        ]


def test_suite_sizes():
    assert [len(suite) for suite in (*BATCH_SUITES.values(), EXTRACT_RULES)] == [
        12,
        14,
        8,
        18,
        12,
        30,
    ]


def test_score_counts_passed_rules_and_threshold_is_inclusive(spark):
    invalid_fact = FACT | {
        "id_site": None,
        "id_weather": None,
        "particle_type": "mixed",
        "aod_value": -1,
    }
    scored_df = score_test_batches(
        spark,
        {},
        {"fact": [FACT | {"particle_type": "mixed"}]},
        {"fact": [invalid_fact], "dim_date": [{"id_date": 1}]},
        {"fact": [invalid_fact | {"is_enriched": 2}], "dim_date": [{"id_date": 1}]},
    )
    assert collect_sorted(
        scored_df, "batch_id", "round(score * 60, 6)", "approved"
    ) == [
        (1, 60, True),
        (2, 59, True),
        (3, 51, True),
        (4, 50, False),
    ]


def test_approved_batch_loads_all_distinct_facts_and_deduplicates_dimensions(spark):
    first_site = FACT | {"site_name": "First"}
    second_site = FACT | {"site_name": "Second"}
    scored_df = score_test_batches(
        spark,
        {"fact": [FACT], **KEY_ONLY_DIMENSIONS},
        {
            "fact": [FACT, FACT, FACT | {"aod_value": -1}],
            "dim_site": [first_site, second_site],
        },
        {"fact": [FACT], "dim_site": [second_site]},
    )
    to_load = select_rows_to_load(scored_df, {})
    assert collect_sorted(to_load["fact_aod"], "batch_id", "aod_value") == [
        (2, -1),
        (2, 0.3),
        (3, 0.3),
    ]
    assert values(to_load["dim_site"], "site_name") == ["First"]
    assert to_load["dim_date"].isEmpty()
    assert select_rows_to_load(scored_df, to_load)["dim_site"].isEmpty()


def test_dates_are_parsed_and_raw_strings_are_preserved(spark):
    scored_df = score_test_batches(
        spark, {"dim_date": [FACT, FACT | {"id_date": 2, "obs_date": "01/06/2020"}]}
    )
    dim_date_df = select_rows_to_load(scored_df, {})["dim_date"]
    assert collect_sorted(dim_date_df, "obs_date", "sent_date") == [
        (JUNE_FIRST, "2020-06-01"),
        (None, "01/06/2020"),
    ]


def test_weather_from_rejected_batch_is_pending_until_referenced_by_later_approved_fact(
    spark,
):
    scored_df = score_test_batches(
        spark,
        {"fact": [FACT | {"id_weather": 2}]},
        {"dim_weather": [weather(1, 10), weather(2, 20)], **KEY_ONLY_DIMENSIONS},
        {
            "fact": [FACT],
            "dim_weather": [weather(1, 99), weather(2, 99), weather(3, 30)],
        },
    )
    first_load = select_rows_to_load(scored_df, {})
    assert collect_sorted(
        first_load["dim_weather"], "id_weather", "temperature_2m_mean"
    ) == [(1, 10), (3, 30)]
    assert values(first_load[PENDING_WEATHER_TABLE], "id_weather") == [1, 2]
    second_load = select_rows_to_load(
        score_test_batches(spark, {"fact": [FACT, FACT | {"id_weather": 2}]}),
        first_load,
    )
    assert collect_sorted(
        second_load["dim_weather"], "id_weather", "temperature_2m_mean"
    ) == [(2, 20)]


@pytest.mark.parametrize(
    ("missing", "verdict"),
    [
        ((), (30, True)),
        (("precipitable_water", "country", "continent"), (27, True)),
        (("precipitable_water", "country", "continent", "elevation"), (26, False)),
        (WEATHER_MEASURES, (23, False)),
    ],
)
def test_extract_must_pass_27_of_30_rules(spark, missing, verdict):
    weather_row = make_weather_row(JUNE_FIRST)
    rows = [
        make_extract_row(1) | weather_row,
        make_extract_row(2) | weather_row | dict.fromkeys(missing),
    ]
    results_df = validate_extract(
        make_df(spark, build_schema(FINE_EXTRACT, WEATHER), rows)
    )
    assert collect_sorted(results_df, "rules_passed", "approved") == [verdict] * 30
