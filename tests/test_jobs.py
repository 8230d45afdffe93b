from dataclasses import replace
from datetime import date

import pytest

from hazeline.analytics.selection import DEFAULT_SELECTION, Selection
from hazeline.analytics.star import Star
from hazeline.jobs import dashboards, fine_enrichment, ingest, maintenance
from hazeline.jobs.state import read_star_tables
from hazeline.schemas import DIM_STATIC_WEATHER, FINE_EXTRACT
from hazeline.sources.csv_files import InvalidCsvError, write_csv
from hazeline.sources.store import Changes
from tests.builders import (
    JUNE_FIRST,
    make_extract_row,
    make_df,
    make_june_archive,
    lines,
    make_reading,
    shapes,
    make_invalid_readings,
    make_star_tables,
    collect_sorted,
    values,
    make_weather_row,
)

JUNE_SECOND = make_extract_row(id_date=2, obs_date=date(2020, 6, 2))


class FailingWeatherSource:
    def fetch(self, keys):
        raise ConnectionError("the service is down")


def write_csv_rows(file, *rows):
    file.write_text(
        "\n".join(
            ",".join(map(str, cells))
            for cells in (rows[0], *(row.values() for row in rows))
        )
    )


@pytest.fixture
def warehouse(spark, store):
    """Create a warehouse with two fine facts on different days and one coarse fact.

    All facts have a stale static key. Only the first day has weather data.
    """
    stale_fields = {"id_estatic": 77, "is_enriched": 0}
    tables = make_star_tables(
        spark,
        fact_aod=[
            make_extract_row(1, **stale_fields) | {"id_weather": 4, "is_enriched": 1},
            make_extract_row(2, id_date=2, **stale_fields),
            make_extract_row(3, particle_type="coarse", **stale_fields),
        ],
        dim_date=[make_extract_row(), JUNE_SECOND],
        dim_site=[make_extract_row()] * 3,
        dim_wavelength=[make_extract_row()],
        dim_weather=[make_weather_row(JUNE_FIRST) | {"id_weather": 4}],
    )
    warehouse_store = store("warehouse")
    warehouse_store.commit(Changes(replace=tables))
    return warehouse_store


@pytest.fixture
def as_csv(tmp_path):
    def write_input_csv(df):
        write_csv(df, str(tmp_path / "input"))
        return str(tmp_path / "input")

    return write_input_csv


def test_backfill_validates_each_batch_and_is_idempotent(spark, store, as_csv):
    path = as_csv(
        lines(
            spark,
            [*make_invalid_readings(), make_reading(), make_reading(day="20:06:2020")],
        )
    )
    with pytest.raises(ConnectionError):
        ingest.backfill_warehouse(
            path, shapes(spark), FailingWeatherSource(), store("new"), batch_size=2
        )
    for _ in range(2):
        gate_results_df = ingest.backfill_warehouse(
            path, shapes(spark), make_june_archive(spark), store("new"), batch_size=2
        )
    tables = read_star_tables(store("new"))
    assert collect_sorted(gate_results_df, "batch_id", "approved") == [
        (0, False),
        (1, True),
    ]
    assert collect_sorted(tables["fact_aod"], "fact_id", "id_weather") == [
        (5, 1),
        (6, None),
        (7, 1),
        (8, None),
    ]
    assert collect_sorted(tables["dim_site"], "id_site", "site_name", "country") == [
        (2, "Alpha", "Aland")
    ]
    assert values(tables["dim_weather"], "id_weather") == [1]
    with pytest.raises(ValueError, match="reserved"):
        ingest.merge_observations(
            lines(spark, [make_reading()]), shapes(spark), store("new"), "june"
        )


def test_backfill_rerun_rejects_modified_input_file(spark, tmp_path, store):
    file = tmp_path / "daily.csv"
    write_csv_rows(file, make_reading())
    ingest.backfill_warehouse(
        str(file), shapes(spark), make_june_archive(spark), store("new")
    )
    write_csv_rows(file, make_reading(), make_reading("Beta"))
    with pytest.raises(ValueError, match="new warehouse"):
        ingest.backfill_warehouse(
            str(file), shapes(spark), make_june_archive(spark), store("new")
        )


def test_merge_files_loads_new_and_modified_files_and_skips_unchanged(
    spark, tmp_path, warehouse, caplog
):
    def run_merge():
        with caplog.at_level("INFO", "hazeline"):
            return [
                path.rpartition("/")[2]
                for path in ingest.merge_files(str(input_dir), shapes(spark), warehouse)
            ]

    (input_dir := tmp_path / "inbox").mkdir()
    write_csv_rows(input_dir / "daily.csv", make_reading())
    write_csv_rows(input_dir / "old.csv", make_reading())
    assert [run_merge(), run_merge()] == [["daily.csv", "old.csv"], []]
    write_csv_rows(input_dir / "daily.csv", make_reading("Beta"), make_reading("Gamma"))
    assert run_merge() == ["daily.csv"]
    assert (
        warehouse.read("fact_aod").count() == 3 + 4 + 4
        and caplog.text.count("Skipping") == 3
    )


def test_backfill_rejects_non_empty_warehouse(spark, warehouse):
    with pytest.raises(ValueError, match="new warehouse"):
        ingest.backfill_warehouse(
            "unread.csv", shapes(spark), make_june_archive(spark), warehouse
        )


def test_merge_is_idempotent(spark, warehouse):
    lines_df = lines(spark, [make_reading(latitude="9"), make_reading("Beta")])
    for _ in range(2):
        ingest.merge_sites(lines_df, shapes(spark), warehouse)
        assert ingest.merge_observations(
            lines_df, shapes(spark), warehouse, "june"
        ) == range(4, 8)
    assert values(warehouse.read("fact_aod"), "fact_id") == [1, 2, 3, 4, 5, 6, 7]
    assert collect_sorted(warehouse.read("dim_site"), "id_site", "latitude") == [
        (1, 5)
    ] * 3 + [(2, 5)]


def test_approved_extract_replaces_static_keys(spark, warehouse, store, as_csv):
    path = as_csv(
        make_df(
            spark,
            FINE_EXTRACT,
            [make_extract_row(8), make_extract_row(9, latitude=5.00000004)],
        )
    )
    for _ in range(2):
        gate_result = fine_enrichment.enrich_fine_extract(
            path, store("staging"), warehouse, make_june_archive(spark)
        )
        assert gate_result == fine_enrichment.GateResult(30, True)
        assert collect_sorted(warehouse.read("fact_aod"), "fact_id", "id_estatic") == [
            (1, 1),
            (2, None),
            (3, None),
        ]
        assert collect_sorted(
            warehouse.read("dim_estatic"), "id_estatic", "obs_date"
        ) == [(1, JUNE_FIRST)]


def test_rejected_extract_is_staged_but_not_loaded(spark, warehouse, store, as_csv):
    path = as_csv(
        make_df(
            spark,
            FINE_EXTRACT,
            [make_extract_row(8), make_extract_row(9, latitude=6.0)],
        )
    )
    gate_result = fine_enrichment.enrich_fine_extract(
        path, store("staging"), warehouse, make_june_archive(spark)
    )
    assert (gate_result, warehouse.version) == (
        fine_enrichment.GateResult(23, False),
        1,
    )
    assert store("staging").read(fine_enrichment.MERGED).count() == 2
    assert (
        spark.read.csv(
            store("staging").notes[fine_enrichment.MERGED_CSV], header=True
        ).count()
        == 2
    )


def test_failed_enrichment_resumes_from_staged_extract(
    spark, warehouse, store, as_csv, monkeypatch
):
    path = as_csv(make_df(spark, FINE_EXTRACT, [make_extract_row()]))
    with pytest.raises(InvalidCsvError):
        fine_enrichment.enrich_fine_extract(
            f"{path}.absent", store("staging"), warehouse, make_june_archive(spark)
        )
    with pytest.raises(ConnectionError):
        fine_enrichment.enrich_fine_extract(
            path, store("staging"), warehouse, FailingWeatherSource()
        )
    monkeypatch.setattr(
        fine_enrichment,
        "read_extract",
        lambda *_, **__: pytest.fail("the CSV was read again"),
    )
    assert fine_enrichment.enrich_fine_extract(
        path, store("staging"), warehouse, make_june_archive(spark)
    ).approved


def test_extract_modified_after_failure_is_restaged(spark, tmp_path, warehouse, store):
    file = tmp_path / "extract.csv"
    write_csv_rows(file, make_extract_row(8))
    with pytest.raises(ConnectionError):
        fine_enrichment.enrich_fine_extract(
            str(file), store("staging"), warehouse, FailingWeatherSource()
        )
    write_csv_rows(file, make_extract_row(20), make_extract_row(21))
    fine_enrichment.enrich_fine_extract(
        str(file), store("staging"), warehouse, make_june_archive(spark)
    )
    assert values(store("staging").read(fine_enrichment.MERGED), "fact_id") == [20, 21]


@pytest.mark.parametrize(("days", "loaded"), [([1], True), ([], False)])
def test_extract_quality_gate_loads_dimension_only_if_approved(
    spark, store, days, loaded
):
    extract_df = make_df(spark, FINE_EXTRACT, [make_extract_row()])
    fine_enrichment.run_extract_quality_gate(
        extract_df, store("staging"), store("new"), make_june_archive(spark, days)
    )
    assert ("dim_estatic" in store("new")) == loaded


def test_update_static_keys_adds_missing_column_and_is_idempotent(spark, warehouse):
    warehouse.commit(
        Changes(replace={"fact_aod": warehouse.read("fact_aod").drop("id_estatic")})
    )
    static_weather_df = make_df(
        spark,
        DIM_STATIC_WEATHER.schema,
        [make_weather_row(JUNE_FIRST) | {"id_estatic": 5}],
    )
    for _ in range(2):
        maintenance.update_static_keys(warehouse, static_weather_df)
        assert collect_sorted(warehouse.read("fact_aod"), "fact_id", "id_estatic") == [
            (1, 5),
            (2, None),
            (3, None),
        ]


def test_weather_retry_reuses_stored_weather_before_fetching(spark, warehouse):
    retried_df = maintenance.retry_missing_weather(warehouse, make_june_archive(spark))
    assert collect_sorted(retried_df, "fact_id", "outcome") == [
        (2, "fetched"),
        (3, "reused"),
    ]
    assert maintenance.retry_missing_weather(
        warehouse, make_june_archive(spark)
    ).isEmpty()
    facts_df = warehouse.read("fact_aod")
    assert collect_sorted(facts_df, "fact_id", "id_weather", "is_enriched") == [
        (1, 4, 1),
        (2, 5, 1),
        (3, 4, 1),
    ]
    assert values(warehouse.read("dim_weather"), "id_weather") == [4, 5]


def test_compaction_is_idempotent(warehouse):
    for expected in ((3, 1, 1, 3), (1, 1, 1, 1)):
        report_df = maintenance.compact(read_star_tables(warehouse), warehouse)
        assert collect_sorted(
            report_df.where("table_name = 'dim_site'").drop("table_name")
        ) == [expected]


def test_date_filter_prunes_files_of_other_years_after_compaction(spark, warehouse):
    prior_year = make_extract_row(
        4, id_date=3, obs_date=date(2019, 6, 1), obs_year=2019
    )
    wrong_year = make_extract_row(5, id_date=4, obs_year=2018)
    early_fact = make_extract_row(6, id_date=5)
    warehouse.commit(
        Changes(
            make_star_tables(
                spark,
                fact_aod=[prior_year, wrong_year, early_fact],
                dim_date=[prior_year, wrong_year],
            )
        )
    )
    rows_before = collect_sorted(warehouse.read("fact_aod"))
    maintenance.compact(read_star_tables(warehouse), warehouse)
    assert collect_sorted(warehouse.read("fact_aod")) == rows_before

    warehouse.commit(
        Changes(
            make_star_tables(
                spark, fact_aod=[make_extract_row(7)], dim_date=[early_fact]
            )
        )
    )
    june_selection = Selection(first_date=JUNE_FIRST, last_date=date(2020, 6, 30))
    pruned_tables = read_star_tables(warehouse, june_selection.years)
    assert (
        len(pruned_tables["fact_aod"].inputFiles())
        == len(warehouse.read("fact_aod").inputFiles()) - 1
    )
    assert values(
        june_selection.apply(Star.of(pruned_tables)).rows("fact_id"), "fact_id"
    ) == [1, 2, 3, 5, 6, 7]


def test_facet_values_ignore_selection_and_measures_and_axes_are_configurable(
    spark, warehouse, store
):
    beta_row = make_extract_row(
        4,
        id_date=3,
        obs_year=2019,
        id_site=2,
        site_name="Beta",
        country="Bland",
        id_weather=4,
    )
    warehouse.commit(
        Changes(
            make_star_tables(
                spark, fact_aod=[beta_row], dim_site=[beta_row], dim_date=[beta_row]
            )
        )
    )
    star = Star.of(read_star_tables(warehouse))
    live_store = store("live")
    fine_store = store("fine")

    extra_tables = ["facet_values", "climate_pairs"]
    dashboards.refresh_live_dashboard(
        star,
        live_store,
        Selection(countries=["Bland"]),
        extra_tables,
        ["sunshine_duration"],
    )
    assert values(
        live_store.read("facet_values").where("facet = 'country'"), "text_value"
    ) == ["Aland", "Bland"]
    points = collect_sorted(live_store.read("climate_pairs"), "x_name", "fact_id")
    assert points == [("angstrom_exponent", 4), ("sunshine_duration", 4)]

    axes = ("precipitable_water", "sunshine_duration")
    dashboards.refresh_fine_dashboard(
        star, fine_store, (2020, 2020), ["Alpha"], ["facet_values"], axes
    )
    facet_values = collect_sorted(
        fine_store.read("facet_values"), "text_value", "number_value"
    )
    assert facet_values == [("Alpha", None), ("Beta", None), (None, 2019), (None, 2020)]
    assert collect_sorted(
        fine_store.read("climate_heatmap"), "x_low", "y_low", "n_obs"
    ) == [(1.5, 1.0, 1)]


@pytest.mark.parametrize(("countries", "n_facts"), [(["Aland"], 3), (["Nowhere"], 0)])
def test_live_dashboard_writes_all_tables_for_selection(
    spark, warehouse, store, countries, n_facts
):
    output = store("dashboard")
    selection = replace(DEFAULT_SELECTION, countries=countries)
    dashboards.refresh_live_dashboard(
        Star.of(read_star_tables(warehouse)), output, selection
    )
    for table in ("indicators", "histogram", "box_summary", "group_summary"):
        assert sum(values(output.read(table), "n_obs")) == n_facts
    assert sum(values(output.read(dashboards.PANELS_TABLE), "n_obs")) == 6 * n_facts
    assert output.read("correlation_matrix").count() == 49
    assert (
        spark.read.csv(output.notes[dashboards.EXPORT_NAME], header=True).count()
        == n_facts
    )


@pytest.mark.parametrize(("sites", "n_facts"), [(["Alpha"], 1), ([], 0)])
def test_fine_dashboard_writes_all_tables_for_selection(
    warehouse, store, sites, n_facts
):
    output = store("dashboard")
    dashboards.refresh_fine_dashboard(
        Star.of(read_star_tables(warehouse)), output, sites=sites
    )
    tables = (
        dashboards.PANELS_TABLE,
        "site_profile",
        "climate_heatmap",
        "high_low_box_summary",
    )
    assert [output.read(table).count() for table in tables] == [
        5 * n_facts,
        n_facts,
        n_facts,
        7 * n_facts,
    ]
