"""Streaming jobs produce the same results regardless of micro-batch boundaries, restarts or crashes."""

import threading
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from hazeline.jobs.ingest import backfill_warehouse
from hazeline.jobs.maintenance import retry_missing_weather
from hazeline.jobs.state import FINISHED_KEY, VERDICTS_TABLE
from hazeline.operators.messages import (
    CLEAN_BATCH,
    ENRICHED_BATCH,
    FINE_BATCH,
    RAW_BATCH,
    decode,
)
from hazeline.plans import streams_sql
from hazeline.plans.inputs import archive
from hazeline.plans.warehouse import read_loaded_facts
from hazeline.schemas import DIMENSIONS, FINE_ROW, STAR_TABLES
from hazeline.sources.csv_files import read_csv
from hazeline.sources.store import Changes, TableStore
from hazeline.sources.tables import read_table, read_tables, stream_files
from hazeline.sources.topics import FolderTopic
from hazeline.streaming import aggregates, ingest
from hazeline.streaming.routing import route_topic
from hazeline.streaming.sample import sample_fine_rows, sample_fine_topic
from tests.builders import (
    END,
    add_parquet_file,
    add_parquet_slices,
    data,
    make_extract_row,
    make_june_archive,
    make_reading,
    publish_messages,
    shapes,
    make_invalid_readings,
    make_star_tables,
    collect_sorted,
    values,
)
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def topic(tmp_path):
    return lambda name, files_per_trigger=None: FolderTopic(
        str(tmp_path / name), files_per_trigger
    )


def inject_failure_once(monkeypatch, owner, method, *, after):
    """Patch a method to raise on its next call, either before or after running the original."""
    original = getattr(owner, method)

    def fail_once(*args):
        monkeypatch.setattr(owner, method, original)
        if after:
            original(*args)
        raise OSError("machine lost")

    monkeypatch.setattr(owner, method, fail_once)


def fine_rows(*batch_ids):
    return pa.Table.from_pylist(
        [{"fact_id": 1, "batch_id": batch_id} for batch_id in batch_ids],
        to_arrow_schema(FINE_ROW),
    )


def test_warehouse_stream_recovers_from_crash_across_triggers(
    spark, medium_dir, tmp_path, topic, store, monkeypatch
):
    add_parquet_slices(
        tmp_path / "raw",
        pq.read_table(f"{medium_dir}/raw_messages.parquet").sort_by("message_no"),
        3,
    )

    def run_stream():
        shapes_df = read_table(spark, medium_dir, "country_shapes")
        ingest.warehouse_stream(
            topic("raw", 1), shapes_df, archive(spark, medium_dir), store("warehouse")
        )

    inject_failure_once(monkeypatch, TableStore, "commit", after=True)
    with pytest.raises(StreamingQueryException, match="machine lost"):
        run_stream()
    run_stream()
    warehouse = store("warehouse")
    facts_df = read_loaded_facts(warehouse).withColumnRenamed("batch_id", "message_no")
    assert warehouse.version == 3
    assert_same_rows(
        facts_df.toArrow(), run_sql(streams_sql.WAREHOUSE_STREAM_JOB, medium_dir)
    )
    for dimension in DIMENSIONS:
        referenced_ids = set(values(facts_df, dimension.id)) - {None}
        assert values(warehouse.read(dimension.name), dimension.id) == sorted(
            referenced_ids
        )
    expected_fine_ids = run_sql(
        f"SELECT fact_id FROM ({streams_sql.TRANSFORM_STREAM_JOB}) WHERE in_fine_batch",
        medium_dir,
    )
    assert_same_rows(
        warehouse.read(ingest.FINE_EXTRACT_TABLE).select("fact_id").toArrow(),
        expected_fine_ids,
    )


def test_chained_jobs_with_restarts_match_single_warehouse_stream(
    spark, tmp_path, topic, store
):
    shapes_df = shapes(spark)
    weather = make_june_archive(spark)
    segments = [
        (
            1,
            data(make_reading("Beta", "02:06:2020"), make_reading(day="20:06:2020")),
            "{",
            data(*make_invalid_readings()),
        ),
        (
            7,
            data(
                make_reading(),
                make_reading("Beta", "02:06:2020"),
                make_reading("Spoiled", "03:06:2020"),
            ),
            END,
            data(make_reading()),
        ),
    ]
    for segment in segments:
        publish_messages(tmp_path / "raw", *segment)
        ingest.transform_stream(
            topic("raw"), topic("clean"), topic("fine"), shapes_df, store("transform")
        )
        ingest.enrich_stream(
            topic("clean"), topic("enriched"), weather, store("enrich")
        )
        ingest.load_stream(topic("enriched"), store("chained"))
    ingest.warehouse_stream(topic("raw"), shapes_df, weather, store("single"))

    assert collect_sorted(
        store("chained").read(VERDICTS_TABLE), "batch_id", "approved"
    ) == [(1, True), (3, False), (7, True)]
    published_weather_ids = collect_sorted(
        decode(topic("enriched").read(spark), ENRICHED_BATCH),
        "batch_id",
        "dim_weather.id_weather",
    )
    assert published_weather_ids == [(1, [1]), (3, [2]), (7, [3])]
    for name in (*STAR_TABLES, VERDICTS_TABLE):
        expected_df = store("single").read(name)
        assert collect_sorted(
            store("chained").read(name), *expected_df.columns
        ) == collect_sorted(expected_df)
    for name in ("clean", "fine", "enriched"):
        assert collect_sorted(topic(name).read(spark))[-1] == (8, '{"type":"sentinel"}')
    extract_df = read_csv(
        spark, sample_fine_topic(topic("fine"), store("sample"), target=3), FINE_ROW
    )
    assert collect_sorted(extract_df, "batch_id", "fact_id", "country") == [
        (1, fact_id, "Aland") for fact_id in (1, 2, 3, 4)
    ]


@pytest.mark.parametrize(
    ("owner", "method"), [(TableStore, "commit"), (FolderTopic, "publish")]
)
def test_messages_are_delivered_exactly_once_after_crash(
    spark, tmp_path, topic, store, monkeypatch, owner, method
):
    publish_messages(
        tmp_path / "raw",
        1,
        data(make_reading()),
        data(make_reading(angstrom_exponent="0.5")),
        END,
    )

    def run_stream():
        ingest.transform_stream(
            topic("raw"),
            topic("clean"),
            topic("fine"),
            shapes(spark),
            store("transform"),
        )

    inject_failure_once(monkeypatch, owner, method, after=False)
    with pytest.raises(StreamingQueryException, match="machine lost"):
        run_stream()
    run_stream()
    publish_messages(tmp_path / "raw", 4, data(make_reading()))
    run_stream()
    assert collect_sorted(
        decode(topic("clean").read(spark), CLEAN_BATCH), "fact.fact_id"
    ) == [([1, 2],), ([3, 4],)]
    assert collect_sorted(
        decode(topic("fine").read(spark), FINE_BATCH), "rows.fact_id"
    ) == [([1, 2],)]
    assert [
        values(topic(name).read(spark), "message_no") for name in ("clean", "fine")
    ] == [[1, 2, 3], [1, 3]]


@pytest.mark.parametrize(("retry_failed", "second_id"), [(False, None), (True, 1)])
def test_failed_lookup_is_cached_across_restarts(
    spark, tmp_path, topic, store, retry_failed, second_id
):
    batch = {
        "type": "clean_batch",
        "fact": [{"id_date": 1, "id_site": 1}],
        "dim_date": [{"id_date": 1, "obs_date": "2020-06-01"}],
        "dim_site": [{"id_site": 1, "latitude": 5.00000004, "longitude": 5}],
    }
    for message_no, weather in enumerate(
        [make_june_archive(spark, []), make_june_archive(spark)], 1
    ):
        publish_messages(tmp_path / "clean", message_no, batch)
        ingest.enrich_stream(
            topic("clean"),
            topic("enriched"),
            weather,
            store("enrich"),
            retry_failed=retry_failed,
        )
    published_df = decode(topic("enriched").read(spark), ENRICHED_BATCH)
    assert collect_sorted(published_df, "batch_id", "fact[0].id_weather") == [
        (1, None),
        (2, second_id),
    ]


def test_other_jobs_cannot_assign_ids_until_load_stream_finishes(
    spark, tmp_path, topic, store
):
    publish_messages(
        tmp_path / "enriched", 1, {"type": "enriched_batch", "fact": [{"fact_id": 1}]}
    )
    ingest.load_stream(topic("enriched"), store("warehouse"))
    with pytest.raises(ValueError, match="still"):
        retry_missing_weather(store("warehouse"), make_june_archive(spark))
    publish_messages(tmp_path / "enriched", 2, END)
    ingest.load_stream(topic("enriched"), store("warehouse"))
    assert values(
        retry_missing_weather(store("warehouse"), make_june_archive(spark)), "outcome"
    ) == ["no_key"]


def test_bounded_consumer_commits_backlog_in_chunks_and_resumes_after_crash(
    spark, tmp_path, store, monkeypatch
):
    batch = {"type": "clean_batch", "fact": [{"fact_id": 1}]}
    publish_messages(tmp_path / "clean", 4, batch, END, batch, batch)
    publish_messages(tmp_path / "clean", 1, batch, "{", batch)
    clean_topic = FolderTopic(str(tmp_path / "clean"), max_messages=2)
    enriched_topic = FolderTopic(str(tmp_path / "enriched"))
    inject_failure_once(monkeypatch, TableStore, "commit", after=True)
    with pytest.raises(StreamingQueryException, match="machine lost"):
        ingest.enrich_stream(
            clean_topic, enriched_topic, make_june_archive(spark), store("enrich")
        )
    assert store("enrich").notes["last_message"] == 2
    ingest.enrich_stream(
        clean_topic, enriched_topic, make_june_archive(spark), store("enrich")
    )
    assert values(enriched_topic.read(spark), "message_no") == [1, 3, 4, 5]


def test_country_kpis_track_warehouse_commits(spark, store, monkeypatch):
    def collect_kpis(**options):
        kpis_df = aggregates.track_warehouse_kpis(
            store("warehouse"), store("figures"), **options
        )
        return collect_sorted(kpis_df, "country", "n_obs", "n_sites")

    beta_row = make_extract_row(id_site=2, site_name="Beta", country="Bland")
    warehouse = store("warehouse")
    warehouse.commit(
        Changes(
            append=make_star_tables(
                spark,
                fact_aod=[make_extract_row(), beta_row],
                dim_site=[make_extract_row()],
            )
        )
    )
    assert collect_kpis() == collect_kpis() == [("Aland", 1, 1), (None, 1, 0)]

    final_changes = Changes(
        append=make_star_tables(spark, fact_aod=[beta_row], dim_site=[beta_row]),
        notes={FINISHED_KEY: True},
    )
    monkeypatch.setattr(
        "hazeline.streaming.runner.sleep",
        lambda seconds: warehouse.commit(final_changes),
    )
    assert collect_kpis(follow=True) == [("Aland", 1, 1), ("Bland", 2, 1)]

    warehouse.commit(
        Changes(replace={"fact_aod": warehouse.read("fact_aod").distinct()})
    )
    assert collect_kpis() == [("Aland", 1, 1), ("Bland", 1, 1)]


def test_end_marker_persists_across_restarts(spark, tmp_path, topic, store):
    publish_messages(tmp_path / "raw", 1, None, END)
    route_topic(topic("raw"), RAW_BATCH, store("routing"))
    publish_messages(tmp_path / "raw", 3, data(make_reading()), END)
    routing_log_df = route_topic(topic("raw"), RAW_BATCH, store("routing"))
    outcomes = dict(collect_sorted(routing_log_df, "message_no", "outcome"))
    assert (
        outcomes == {1: "unreadable", 2: "end", 3: "after_end", 4: "after_end"}
        and routing_log_df.count() == 4
    )


def test_out_of_order_messages_fail_the_job(spark, tmp_path, topic, store):
    publish_messages(tmp_path / "raw", 5, data(make_reading()))
    publish_messages(tmp_path / "raw", 4, data(make_reading()))
    with pytest.raises(
        StreamingQueryException, match="Message 4 arrived after message 5"
    ):
        route_topic(topic("raw", 1), RAW_BATCH, store("routing"))


def test_follow_mode_waits_for_messages_and_stops_at_end_marker(
    spark, tmp_path, topic, store
):
    job_thread = threading.Thread(
        target=lambda: ingest.load_stream(
            topic("enriched"), store("warehouse"), follow=True
        ),
        daemon=True,
    )
    publish_messages(tmp_path / "enriched", 1, {"type": "enriched_batch"})
    job_thread.start()
    while job_thread.is_alive() and store("warehouse").version == 0:
        time.sleep(0.2)
    assert job_thread.is_alive()
    topic("enriched").publish(
        spark.sql("""SELECT 2L AS message_no, '{"type": "end"}' AS payload"""), "end"
    )
    job_thread.join(timeout=120)
    assert not job_thread.is_alive()
    assert values(store("warehouse").read(VERDICTS_TABLE), "batch_id") == [1]


def test_sample_includes_complete_batches_split_across_triggers(spark, tmp_path, store):
    def append_and_sample(*batch_ids):
        add_parquet_file(tmp_path / "rows", fine_rows(*batch_ids))
        path = sample_fine_rows(
            stream_files(spark, str(tmp_path / "rows"), FINE_ROW),
            store("sample"),
            target=4,
        )
        return path and values(read_csv(spark, path, FINE_ROW), "batch_id")

    assert append_and_sample() is None
    assert not list(tmp_path.rglob("*.csv"))
    assert append_and_sample(1, 1, 3) == [1, 1, 3]
    assert append_and_sample(5, 5) == [1, 1, 3, 5, 5]
    assert append_and_sample(5, 8) == [1, 1, 3, 5, 5, 5]
    assert append_and_sample(9) == [1, 1, 3, 5, 5, 5]


@pytest.mark.parametrize("table", ["observations", "fact_aod"])
def test_running_aggregates_do_not_double_count_after_crash(
    spark, awkward_dir, store, monkeypatch, table
):
    stream_df = stream_files(
        spark,
        f"{awkward_dir}/{table}.parquet",
        read_table(spark, awkward_dir, table).schema,
        1,
    )

    def run_stream():
        if table == "observations":
            return aggregates.track_monthly_aod(stream_df, store("figures"))
        dimensions = read_tables(spark, awkward_dir, "dim_date", "dim_site")
        return aggregates.track_country_kpis(stream_df, dimensions, store("figures"))

    for after in (True, False):
        inject_failure_once(monkeypatch, TableStore, "commit", after=after)
        with pytest.raises(StreamingQueryException, match="machine lost"):
            run_stream()
    expected_sql = (
        streams_sql.STREAM_MONTHLY_AOD
        if table == "observations"
        else streams_sql.STREAM_COUNTRY_KPIS
    )
    assert_same_rows(run_stream().toArrow(), run_sql(expected_sql, awkward_dir))
    assert store("figures").version == 3
