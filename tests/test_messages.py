import json
import math
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq

from hazeline.operators.batches import unpack_facts
from hazeline.operators.cleaning import parse_message_readings
from hazeline.operators.messages import (
    CLEAN_BATCH,
    ENRICHED_BATCH,
    RAW_BATCH,
    decode,
    encode,
    read_batches,
    route_messages,
)
from hazeline.plans.messages import clean_batch_encode, publish_observations_job
from hazeline.schemas import FACT, READING_DIMENSIONS
from tests.builders import END, data, messages, make_reading, collect_sorted, values


def test_routing_assigns_first_matching_outcome(spark):
    valid = json.dumps(data(make_reading()))
    # The malformed payloads are synthetic.
    expected = {
        valid: "processed",
        f" {valid}\n": "processed",
        '{"type": "data", "rows": [{"aod_500nm": NaN}]}': "processed",
        '{"type": "data", "rows": []}': "empty",
        '{"type": "data"}': "empty",
        '{"rows": {"a": [1]}, "type": "data"}': "empty",
        '{"type": "DATA", "rows": [{}]}': "ignored",
        '{"type": "end"}': "ignored",
        '{"type": "heartbeat", "rows": 5}': "ignored",
        "{}": "ignored",
    }
    malformed = [None, "", "null", "7", "{'type': 'data'}"]
    malformed += [
        valid[:-1],
        valid[:-2],
        valid + "x",
        valid + "]",
        valid * 2,
        f"[{valid}]",
    ]
    malformed += [
        valid + ",{}] junk",
        valid + ", null]",
        valid + ',{"_guard": 0}]',
        f"{valid},{valid}",
        valid + ',"',
    ]
    expected |= dict.fromkeys(malformed, "unreadable") | {
        json.dumps(END): "end",
        "{ }": "after_end",
    }
    routed_df = route_messages(
        messages(spark, *expected), RAW_BATCH, end=len(expected) - 1
    )
    assert [
        outcome for _, outcome in collect_sorted(routed_df, "message_no", "outcome")
    ] == list(expected.values())
    assert values(read_batches(messages(spark, *expected), RAW_BATCH), "batch_id") == [
        1,
        2,
        3,
    ]


def test_end_of_stream_is_detected_only_from_type_field(spark):
    messages_df = messages(
        spark,
        data(make_reading("sentinel")),
        '{"type": "sent\\u0069nel"}',
        data(make_reading()),
    )
    assert values(read_batches(messages_df, RAW_BATCH), "batch_id") == [1]


def test_bands_and_date_field_are_resolved_per_record(spark):
    records = [
        {
            "aod_2130nm": 1e-7,
            "aod_500nm": "n/a",
            "aod_empty": 1,
            "obs_date": "2020-06-01",
            "site_name": -999,
        },
        {
            "date_dmy": None,
            "obs_date": "2020-06-01",
            "site_name": math.nan,
            "latitude": " 5 ",
        },
    ]
    readings_df = parse_message_readings(
        decode(messages(spark, data(*records)), RAW_BATCH)
    )
    assert collect_sorted(
        readings_df,
        "line_no",
        "obs_date",
        "site_name",
        "latitude",
        "n_bands",
        "bands.aod_value",
    ) == [
        (0, date(2020, 6, 1), None, None, 2, [1e-7]),
        (1, None, None, 5.0, 0, []),
    ]


def test_unquoted_nan_decodes_to_null_and_strings_are_preserved(spark):
    names = ["NaN", '"NaN"', 'a": NaN', ": NaN", 'b\\": NaN']
    sites = [
        {"id_site": float(site_id), "site_name": name, "country": math.nan}
        for site_id, name in enumerate(names)
    ]
    batch = {
        "type": "enriched_batch",
        "fact": [{"fact_id": 2**60 + 1, "id_site": math.nan}],
        "dim_site": sites,
    }
    row = decode(messages(spark, batch), ENRICHED_BATCH).first()
    assert [(site.id_site, site.site_name, site.country) for site in row.dim_site] == [
        (site_id, name, None) for site_id, name in enumerate(names)
    ]
    assert (row.fact[0].fact_id, row.fact[0].id_site, row.dim_weather) == (
        2**60 + 1,
        None,
        [],
    )


def test_unquoted_nan_decodes_to_null_after_arbitrary_whitespace(spark):
    whitespace = " \n" * 5000
    payload = f'{{"type": "enriched_batch", "dim_site": [{{"site_name"{whitespace}:{whitespace}NaN, "id_site": 1}}]}}'
    assert collect_sorted(
        decode(messages(spark, payload), ENRICHED_BATCH), "dim_site.site_name"
    ) == [([None],)]


def test_type_mismatch_does_not_affect_other_tables_or_fields(spark):
    batch = {
        "dim_date": "none",
        "fact": [{"fact_id": "x", "id_site": 2}, {"fact_id": 3}],
        "type": "enriched_batch",
    }
    decoded_df = decode(messages(spark, batch), ENRICHED_BATCH)
    assert collect_sorted(decoded_df, "fact.fact_id", "fact.id_site", "dim_date") == [
        ([None, 3], [2, None], [])
    ]


def test_fact_resolves_to_first_dimension_row_with_matching_id(spark):
    sites = [
        {"site_name": "No id"},
        {"id_site": 1, "site_name": "First"},
        {"id_site": 1, "site_name": "Second"},
    ]
    batch = {
        "type": "clean_batch",
        "fact": [{"id_site": 1}, {"id_site": 2}, {}],
        "dim_site": sites,
    }
    facts_df = unpack_facts(decode(messages(spark, batch), CLEAN_BATCH))
    assert collect_sorted(facts_df, "fact_pos", "dim_site.site_name") == [
        (0, "First"),
        (1, None),
        (2, None),
    ]


def test_encode_decode_round_trip(spark, small_dir):
    batches_df = decode(
        spark.read.parquet(f"{small_dir}/enriched_messages.parquet"), ENRICHED_BATCH
    )
    assert collect_sorted(
        decode(encode(batches_df, ENRICHED_BATCH), ENRICHED_BATCH)
    ) == collect_sorted(batches_df)


def test_published_messages_contain_all_lines_in_order(spark, tables_dir):
    source_rows = (
        pq.read_table(f"{tables_dir}/observations.parquet")
        .sort_by("line_no")
        .to_pylist()
    )
    chunks = [
        source_rows[start : start + 100] for start in range(0, len(source_rows), 100)
    ]
    published = [
        (*row[:-1], json.loads(row[-1]))
        for row in collect_sorted(publish_observations_job(spark, tables_dir))
    ]
    assert published == [
        *(
            (
                message_no,
                "data",
                len(rows),
                rows[0]["line_no"],
                rows[-1]["line_no"],
                data(*rows),
            )
            for message_no, rows in enumerate(chunks)
        ),
        (len(chunks), "sentinel", 0, None, None, END),
    ]


def test_clean_batches_contain_facts_and_deduplicated_dimension_rows(spark, tables_dir):
    rows_by_batch = defaultdict(list)
    for row in pq.read_table(f"{tables_dir}/fine_rows.parquet").to_pylist():
        rows_by_batch[row["batch_id"]].append(row)
    encoded_messages = clean_batch_encode(spark, tables_dir).collect()
    assert sorted(message.batch_id for message in encoded_messages) == sorted(
        rows_by_batch
    )
    for message in encoded_messages:
        body, rows = json.loads(message.payload), rows_by_batch[message.batch_id]
        expected = {"fact": [tuple(row[name] for name in FACT.names) for row in rows]}
        for dimension in READING_DIMENSIONS:
            dim_rows = {tuple(row[name] for name in dimension.columns) for row in rows}
            expected[dimension.name] = [
                dim_row for dim_row in dim_rows if dim_row[0] is not None
            ]
        assert body.pop("type") == "clean_batch"
        for table, records in body.items():
            actual = [tuple(record.values()) for record in records]
            assert sorted(actual, key=repr) == sorted(expected[table], key=repr)
            assert [record[0] for record in actual] == sorted(
                record[0] for record in actual
            )
        assert list(message[1:5]) == [len(records) for records in expected.values()]
