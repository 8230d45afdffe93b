import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException

from hazeline.cli import main
from hazeline.operators.cleaning import find_band_columns
from hazeline.runtime.scratch import materialize, scratch_scope, shared_root
from hazeline.schemas import FINE_EXTRACT
from hazeline.sources.csv_files import (
    InvalidCsvError,
    read_csv,
    read_extract,
    read_observations,
    write_csv,
)
from hazeline.sources.store import MAX_SMALL_PARTS, Changes
from hazeline.sources.topics import FolderTopic
from tests.awkward_tables import EDGE_CASE_NAMES
from tests.builders import make_df, messages, settings, collect_sorted, values


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [*EDGE_CASE_NAMES, None, " padded ", "a\r\nb", '""', "\t"]
    df = make_df(
        spark,
        "text string, number double",
        [(text, 0.1 + 0.2) for text in texts] + [("x", None)],
    )
    write_csv(df, str(tmp_path / "out"))
    assert collect_sorted(
        read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_sorted(df)


def test_read_observations_renames_columns_and_numbers_rows_in_file_order(
    spark, tmp_path, many_partitions
):
    # The network name in the first column header is fictional.
    header = "SKYNETWORK_Site,Date(dd:mm:yyyy),AOD_500nm,N[AOD_500nm],Site_Latitude(Degrees),Version(1.5),Empty,Empty"
    csv_path = tmp_path / "daily.csv"
    csv_path.write_text(
        "\n".join(
            [
                header,
                *(f"S{line_no},01:06:2020,0.1,3,5.0,x,," for line_no in range(1, 2001)),
            ]
        )
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        observations_df = read_observations(spark, str(csv_path))
    assert find_band_columns(observations_df) == {"aod_500nm": 500.0}
    assert collect_sorted(observations_df, "line_no", "site_name", "latitude") == [
        (n, f"S{n}", "5.0") for n in range(1, 2001)
    ]


def test_read_extract_matches_columns_by_name_and_accepts_float_ids(spark, tmp_path):
    csv_path = tmp_path / "extract.csv"
    csv_path.write_text(
        "latitude,id_site,elevation,fact_id\n5.5,3.0,NaN,9007199254740993\n"
    )
    extract_df = read_extract(spark, str(csv_path), FINE_EXTRACT, required=["latitude"])
    assert collect_sorted(extract_df, "fact_id", "id_site", "latitude") == [
        (2**53 + 1, 3, 5.5)
    ]
    assert collect_sorted(extract_df, "elevation", "country") == [(None, None)]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [(None, "does not exist"), ("", "lacks"), ("a,b\n1,2\n", "lacks")],
)
def test_read_extract_rejects_missing_file_or_required_columns(
    spark, tmp_path, content, complaint
):
    csv_path = tmp_path / "extract.csv"
    if content is not None:
        csv_path.write_text(content)
    with pytest.raises(InvalidCsvError, match=complaint):
        read_extract(spark, str(csv_path), FINE_EXTRACT, required=["latitude"])


def test_truncated_extract_raises_instead_of_returning_nulls(spark, tmp_path):
    (tmp_path / "extract.csv").write_text("latitude,longitude\n5,5\n5\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_extract(
            spark, str(tmp_path / "extract.csv"), FINE_EXTRACT, required=["latitude"]
        ).collect()


def test_large_extract_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "extract.csv").write_text(
        "\n".join(["fact_id,latitude", *(f"{fact_id},5" for fact_id in range(3000))])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        extract_df = read_extract(
            spark, str(tmp_path / "extract.csv"), FINE_EXTRACT, required=["latitude"]
        )
        fact_ids, partition_ids = zip(
            *collect_sorted(extract_df, "fact_id", "spark_partition_id()"), strict=True
        )
    assert fact_ids == tuple(range(3000)) and len(set(partition_ids)) > 2


def test_embedded_newlines_in_extract_require_multiline_option(spark, tmp_path):
    csv_path = tmp_path / "extract.csv"
    csv_path.write_text('latitude,site_name,unused\n5,"two\nlines",x\n')
    assert values(
        read_extract(spark, str(csv_path), FINE_EXTRACT, [], multiline=True),
        "site_name",
    ) == ["two\nlines"]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_extract(spark, str(csv_path), FINE_EXTRACT, []).collect()


def test_read_observations_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("line_no,aod_440nm\n1,0.1\n")
    (tmp_path / "b.csv").write_text("line_no,aod_870nm\n2,0.1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_observations(spark, str(tmp_path)).collect()


def test_store_persists_appends_replacements_and_metadata(spark, store):
    for i in range(5):
        df = spark.range(i, i + 1)
        notes = {f"n{i % 2}": i}
        store("tables").commit(
            Changes(append={"log": df}, replace={"latest": df}, notes=notes)
        )
    reopened = store("tables")
    assert (
        values(reopened.read("log"), "id"),
        values(reopened.read("latest"), "id"),
    ) == ([0, 1, 2, 3, 4], [4])
    assert (reopened.version, reopened.notes) == (5, {"n0": 4, "n1": 3})
    with pytest.raises(KeyError):
        reopened.read("other")


def test_empty_append_creates_no_directory(spark, store, tmp_path):
    table_store = store("tables")
    for n_rows in (0, 2, 0):
        table_store.commit(
            Changes(
                append={
                    "log": spark.range(5).where(f"id < {n_rows}"),
                    "unused": spark.range(0),
                }
            )
        )
    assert values(table_store.read("log"), "id") == [0, 1] and table_store.read(
        "unused"
    ).dtypes == [("id", "bigint")]
    assert [
        str(directory) for directory in tmp_path.glob("tables/*/v*")
    ] == table_store.paths("log")


def test_small_part_compaction_preserves_incremental_reads(spark, store):
    table_store = store("tables")
    for i in range(20):
        table_store.commit(
            Changes(append={"log": spark.range(i, i + 1, numPartitions=1)})
        )
        assert len(table_store.paths("log")) <= MAX_SMALL_PARTS
    assert values(store("tables").read("log"), "id") == list(range(20))
    assert values(store("tables").appended_since("log", 5), "id") == list(range(5, 20))
    table_store.commit(Changes(replace={"log": spark.range(1)}))
    assert (
        table_store.appended_since("log", 20) is None
        and table_store.appended_since("log", 21).isEmpty()
    )


def test_failed_commit_leaves_store_unchanged(spark, store):
    store("tables").commit(Changes(append={"good": spark.range(1)}))
    failing_df = spark.range(1).selectExpr("string(raise_error('disk full')) AS id")
    with pytest.raises(PySparkException):
        store("tables").commit(
            Changes(
                append={"good": spark.range(5), "bad": failing_df}, notes={"done": True}
            )
        )
    assert (store("tables").read("good").count(), store("tables").notes) == (1, {})


def test_second_concurrent_writer_fails_to_commit(spark, store):
    first_writer = store("tables")
    second_writer = store("tables")
    first_writer.commit(Changes(append={"log": spark.range(1)}))
    with pytest.raises(FileExistsError):
        second_writer.commit(Changes(append={"log": spark.range(5)}))
    assert store("tables").read("log").count() == 1


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, store):
    table_store = store("tables")
    table_store.commit(Changes(append={"log": spark.range(1)}))
    table_store.commit(
        Changes(append={"log": spark.range(1, 2).selectExpr("id", "'new' AS note")})
    )
    assert collect_sorted(table_store.read("log")) == [(0, None), (1, "new")]
    with pytest.raises(TypeError, match="log.id"):
        table_store.commit(
            Changes(append={"log": spark.range(1).selectExpr("string(id) AS id")})
        )


def test_store_is_readable_from_copied_directory(spark, store, tmp_path):
    store("original").commit(Changes(append={"log": spark.range(3)}))
    shutil.copytree(tmp_path / "original", tmp_path / "copy")
    assert all("/copy/" in path for path in store("copy").read("log").inputFiles())


def test_publish_is_idempotent_per_segment(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    assert topic.read(spark).isEmpty()
    topic.publish(messages(spark, "first"), "a")
    topic.publish(messages(spark, "repeated"), "a")
    assert values(topic.read(spark), "payload") == ["first"]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlsplit(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(materialize(spark.range(1)))
        assert scoped_file.is_relative_to(urlsplit(shared_root(spark)).path)
    assert outer_file.exists() and not scoped_file.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/ck/"}
            )
        )
        == "hdfs:/ck"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_unused_folders_lists_only_superseded_and_orphaned_directories(
    spark, store, capsys
):
    table_store = store("tables")
    assert table_store.unused_folders() == []
    orphaned = table_store.side_path("export")
    export = table_store.side_path("export")
    table_store.commit(
        Changes(
            append={"log": spark.range(1)},
            replace={"state": spark.range(1)},
            notes={"export": export},
        )
    )
    [superseded] = table_store.paths("state")
    table_store.commit(Changes(replace={"state": spark.range(2)}))
    in_progress = table_store.side_path("export")
    unmanaged = f"{table_store.folder}/export/v1-by-hand"
    for directory in (orphaned, export, in_progress, unmanaged):
        Path(directory).mkdir(parents=True)
    assert [table_store.unused_folders(n_commits) for n_commits in (1, 2, 3)] == [
        [orphaned, superseded],
        [orphaned],
        [],
    ]
    main(["list-unused", table_store.folder, "--keep-commits", "1"])
    assert (
        capsys.readouterr().out.split() == [orphaned, superseded]
        and Path(superseded).exists()
    )
    with pytest.raises(ValueError):
        table_store.unused_folders(0)
