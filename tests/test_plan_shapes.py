"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from hazeline.operators import joins
from hazeline.plans import dashboard, fine, observations, quality, warehouse
from hazeline.sources.topics import FolderTopic
from hazeline.streaming.ingest import warehouse_stream
from tests.builders import (
    data,
    make_june_archive,
    make_reading,
    publish_messages,
    shapes,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(
            writer._df._sc._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def steps(plan):
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_filters_and_projections_are_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(fine.fine_daily_means(spark, small_dir))
    assert (
        "EqualTo(particle_type,fine)" in plan
        and "GreaterThanOrEqual(obs_year,2015)" in plan
    )
    assert "ReadSchema: struct<id_weather:bigint>" in plan
    assert not re.search(r"ReadSchema: .*(obs_time|angstrom_exponent)", plan)


def test_facts_are_aggregated_before_joining_large_dimension(
    spark, small_dir, plan_of, no_broadcast, monkeypatch
):
    monkeypatch.setattr(
        joins,
        "hot_key_pieces",
        lambda *_: pytest.fail("totals were searched for hot keys"),
    )
    operators = steps(plan_of(dashboard.country_means(spark, small_dir)))
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert "BroadcastExchange" not in operators


def test_each_band_is_parsed_once(spark, small_dir, plan_of):
    assert (
        plan_of(observations.observations_long(spark, small_dir)).count("zip_with") == 1
    )


def test_batches_are_decoded_once_and_scored_without_hash_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(quality.batch_quality_scores(spark, small_dir))
    assert plan.count("regexp_replace") == plan.count("from_json") == 1
    assert "hashpartitioning" not in plan


def test_fact_id_assignment_reuses_readings_shuffle(spark, small_dir, plan_of):
    operators = steps(plan_of(observations.keyed_facts(spark, small_dir)))
    assert operators.count("Exchange") == 1
    assert (
        operators.index("Exchange")
        < operators.index("Generate")
        < operators.index("Window")
    )


def test_backfill_avoids_python_udfs_single_partitions_and_cross_joins(
    spark, small_dir, written_plans
):
    warehouse.warehouse_backfill_job(spark, small_dir)
    assert len(written_plans) > 10
    assert not re.search(
        r"SinglePartition|Python|Arrow|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_micro_batch_pushes_range_filters_down_to_weather_history_scans(
    spark, tmp_path, store, written_plans
):
    for day in (1, 2):
        publish_messages(tmp_path / "raw", day, data(make_reading(day=f"{day}:6:2020")))
    warehouse_stream(
        FolderTopic(str(tmp_path / "raw"), 1),
        shapes(spark),
        make_june_archive(spark),
        store("warehouse"),
    )
    for table, bound in {
        "tried_weather_keys": "(obs_date,2020-06-02)",
        "dim_weather": "(id_weather,2)",
    }.items():
        scans = re.findall(rf"Location: .*/{table}/.*\n(.*)", "".join(written_plans))
        assert scans and all(
            f"{comparison}ThanOrEqual{bound}" in scan
            for comparison in ("Greater", "Less")
            for scan in scans
        )
