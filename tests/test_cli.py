"""End-to-end CLI tests, from raw file ingestion to dashboards."""

import pytest

from hazeline.cli import main
from hazeline.jobs.dashboards import FINE_EXTRAS, LIVE_EXTRAS
from hazeline.sources.csv_files import write_csv
from hazeline.sources.store import Changes
from tests.builders import (
    make_extract_row,
    make_june_archive,
    lines,
    make_reading,
    shapes,
    make_star_tables,
    values,
)


@pytest.fixture
def run(spark, tmp_path):
    """Write sample readings, country shapes and weather to `tmp_path`, and return a CLI runner that expands `@` to that directory."""
    write_csv(
        lines(spark, [make_reading(), make_reading("Beta", "02:06:2020")]),
        str(tmp_path / "file"),
    )
    shapes(spark).write.parquet(str(tmp_path / "shapes"))
    make_june_archive(spark).table.write.parquet(str(tmp_path / "weather"))
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_maintenance_commands_on_adopted_warehouse(run, store, small_dir):
    run(f"adopt {small_dir} @warehouse")
    run("merge @file @warehouse --shapes @shapes")
    run("retry-weather @warehouse --weather @weather")
    run("compact @warehouse")
    run("audit @warehouse @audit")
    assert (
        values(
            store("warehouse").read("fact_aod").where("line_no IS NOT NULL"),
            "is_enriched",
        )
        == [1] * 4
    )
    assert values(store("audit").read("key_integrity"), "n_repeated_ids") == [0] * 4


def test_rejected_extract_exits_without_committing(run, tmp_path, store, small_dir):
    run(f"adopt {small_dir} @warehouse")
    (tmp_path / "extract.csv").write_text(
        "obs_date,latitude,longitude\n2020-06-01,5,5\n"
    )
    with pytest.raises(SystemExit, match="Nothing was loaded"):
        run("enrich-fine @extract.csv @staging @warehouse --weather @weather")
    assert store("warehouse").version == 1


def test_include_unknown_flag_includes_facts_without_country(spark, run, store):
    store("warehouse").commit(
        Changes(make_star_tables(spark, fact_aod=[make_extract_row()]))
    )
    for flag, n_facts in (("", 0), ("--include-unknown", 1)):
        run(f"live-dashboard @warehouse @live {flag}")
        assert values(store("live").read("indicators"), "n_obs") == [n_facts]


def test_nonexistent_warehouse_path_exits_with_error(run):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("live-dashboard @wearhouse @live")
