"""Generate edge-case copies of the sample tables that still satisfy their producers' guarantees.

Rows are duplicated and shuffled across several files, any nullable value may be null, a third of the facts
are skewed to one station, and site names contain characters that need escaping in CSV and JSON.
"""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import add_parquet_slices

EDGE_CASE_NAMES = (
    "",
    " ",
    'a "b", c',
    "two\nlines",
    "back\\slash\\",
    "NaN",
    '"NaN"',
    "null",
    "x: NaN",
    "😀",
    "Ｚ",
    "#1",
)

# Table name -> (key columns, other non-nullable columns).
_TABLE_CONSTRAINTS = {
    "observations": (["line_no"], []),
    "country_shapes": (["shape_id"], ["country", "continent"]),
    "raw_messages": (["message_no"], ["sent_at"]),
    "clean_messages": (["message_no"], ["sent_at"]),
    "enriched_messages": (["message_no"], ["sent_at"]),
    "weather_archive": (["obs_date", "latitude", "longitude"], []),
    "fine_rows": (["fact_id"], ["batch_id"]),
    "fact_aod": (["fact_id"], ["aod_value", "id_wavelength", "is_enriched"]),
    "dim_date": (["id_date"], []),
    "dim_site": (["id_site"], ["latitude", "longitude"]),
    "dim_wavelength": (["id_wavelength"], ["wavelength_nm"]),
    "dim_weather": (["id_weather"], ["obs_date", "latitude", "longitude"]),
}
_TABLES_WITHOUT_DUPLICATES = (
    "observations",
    "country_shapes",
    "raw_messages",
    "clean_messages",
    "enriched_messages",
)


def write_edge_case_copy(source: Path, target: Path) -> None:
    rng = np.random.default_rng(1)
    for name, (key_columns, required_columns) in _TABLE_CONSTRAINTS.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = [
            _corrupt_row(name, row, key_columns, required_columns)
            for row in table.to_pylist()
        ]
        if name not in _TABLES_WITHOUT_DUPLICATES:
            rows += rows[::9] + rows[:1] * (len(rows) // 2)
        shuffled = pa.Table.from_pylist(rows, table.schema).take(
            rng.permutation(len(rows))
        )
        add_parquet_slices(target / f"{name}.parquet", shuffled, 3)


def write_empty_copy(source: Path, target: Path) -> None:
    for name in _TABLE_CONSTRAINTS:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )


def _corrupt_row(
    table_name: str, row: dict, key_columns: list[str], required_columns: list[str]
) -> dict:
    """Corrupt a row deterministically based on its key, so that duplicate rows remain identical."""

    def hash_bucket(salt: str, n_buckets: int) -> int:
        return (
            zlib.crc32(repr([salt, *(row[name] for name in key_columns)]).encode())
            % n_buckets
        )

    if "site_name" in row and hash_bucket("rename", 5) == 0:
        row = row | {
            "site_name": EDGE_CASE_NAMES[hash_bucket("name", len(EDGE_CASE_NAMES))]
        }
    if table_name == "fact_aod" and hash_bucket("busy station", 3) == 0:
        row = row | {"id_site": 1}
    return {
        name: (
            value
            if name in key_columns + required_columns or hash_bucket(name, 47)
            else None
        )
        for name, value in row.items()
    }
