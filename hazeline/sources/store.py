"""Parquet table store with atomic multi-table commits.

A batch updates up to a dozen tables, and Spark may replay it after a crash. Each write therefore goes to its own
directory (a "part"), and a versioned manifest, written last, lists the parts of every table. Readers see only the
parts in the latest manifest. Committed data is never overwritten or deleted.
"""

import json
import re
from collections.abc import Container, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from hazeline.runtime.concurrency import run_concurrently
from hazeline.runtime.folders import (
    qualify_path,
    exists,
    generate_unique_name,
    resolve_hadoop_path,
    read_text,
    list_subfolders,
    write_atomically_if_absent,
    write_text,
)
from hazeline.runtime.parquet import write_parquet
from hazeline.schemas import build_schema
from hazeline.sources.tables import empty_table

# Streaming appends create many small parts. Once a table has this many, the next append compacts them.
MAX_SMALL_PARTS = 8
SMALL_PART_ROWS = 250_000
# Part and side path directory names start with the commit version they were written for.
_VERSION_DIR_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]{32}")


@dataclass(frozen=True)
class Changes:
    """Table appends, table replacements and small JSON metadata values (`notes`) to commit atomically.

    `split_by` maps a replaced table to an integer partition column, which is encoded in directory names and
    dropped from the stored schema.
    """

    append: Mapping[str, DataFrame] = field(default_factory=dict)
    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    split_by: Mapping[str, str] = field(default_factory=dict)

    def __or__(self, other: "Changes") -> "Changes":
        return Changes(
            {**self.append, **other.append},
            {**self.replace, **other.replace},
            {**self.notes, **other.notes},
            {**self.split_by, **other.split_by},
        )


class TableStore:
    """The tables in one directory, as of the latest commit. If two writers conflict, the later commit fails."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.version = 0
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, dict[str, Any]] = {}
        self.refresh()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        latest_version, step = self.version, 1
        while step:
            if exists(self.spark, self._commit_path(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version > self.version:
            manifest = self._state_at(latest_version)
            self.version, self._tables, self.notes = (
                latest_version,
                manifest["tables"],
                manifest["notes"],
            )

    def read(
        self,
        name: str,
        if_absent: StructType | None = None,
        partitions: Container[int] | None = None,
    ) -> DataFrame:
        """Read a table's committed rows. A missing table raises KeyError, or is empty if `if_absent` gives a schema.

        `partitions` prunes a partitioned table to the given values. Rows appended after partitioning are always read.
        """
        if name in self:
            return self._scan(name, self.paths(name, partitions))
        if if_absent is None:
            raise KeyError(f"{self.folder} has no table {name}")
        return empty_table(self.spark, if_absent)

    def appended_since(self, name: str, version: int) -> DataFrame | None:
        """Return the rows appended after `version`, or None unless the table existed then and was not replaced since."""
        if (
            name not in self
            or not self._tables[name].get("since", self.version)
            <= version
            <= self.version
        ):
            return None
        manifests = map(self._state_at, range(version + 1, self.version + 1))
        parts = [
            part
            for manifest in manifests
            for part in manifest["appended"].get(name, [])
        ]
        return self._scan(name, self._part_paths(name, parts))

    def read_existing(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Read the named tables, skipping any that do not exist."""
        return {name: self.read(name) for name in names if name in self}

    def paths(self, name: str, partitions: Container[int] | None = None) -> list[str]:
        """Return the Parquet directories that make up a table, for use by external readers."""
        entry = self._tables[name]
        partition_values = ((part, part.partition("=")[2]) for part in entry["parts"])
        parts = [
            part
            for part, value in partition_values
            if partitions is None or not value.isdigit() or int(value) in partitions
        ]
        return [*entry["adopted"], *self._part_paths(name, parts)]

    def side_path(self, label: str) -> str:
        """Return a unique path for non-Parquet files, which the next commit can reference in its `notes`."""
        return f"{self.folder}/{label}/{generate_unique_name(f'v{self.version + 1}')}"

    def unused_folders(self, keep_commits: int = 1) -> list[str]:
        """List superseded and orphaned directories not needed by the latest `keep_commits` commits. Deletes nothing.

        Directories written after the oldest retained commit are excluded, which protects in-progress writes.
        """
        if keep_commits < 1:
            raise ValueError("The newest commit must be kept")
        oldest_version = self.version - keep_commits + 1
        if oldest_version < 1:
            return []
        referenced_dirs = {
            match[0]
            for match in _VERSION_DIR_PATTERN.finditer(
                read_text(self.spark, self._commit_path(oldest_version))
            )
        }
        return [
            f"{self.folder}/{table}/{name}"
            for table in list_subfolders(self.spark, self.folder)
            for name in list_subfolders(self.spark, f"{self.folder}/{table}")
            if (match := _VERSION_DIR_PATTERN.fullmatch(name))
            and int(match[1]) <= oldest_version
            and name not in referenced_dirs
        ]

    def commit(self, changes: Changes) -> None:
        """Write all changes, then publish them atomically. Tables are created on first write."""
        entries = {
            name: self._extended(name, df.schema) for name, df in changes.append.items()
        }
        for name, df in changes.replace.items():
            entries[name] = self._entry(
                StructType(
                    [f for f in df.schema if f.name != changes.split_by.get(name)]
                )
            )
        write_tasks = {
            name: partial(self._write_part, name, df, changes.split_by.get(name))
            for name, df in {**changes.append, **changes.replace}.items()
        }
        write_results = run_concurrently(self.spark, write_tasks)
        entry_updates = {
            name: partial(self._with_parts, name, entry, *write_results[name])
            for name, entry in entries.items()
        }
        appended_parts = {name: write_results[name][0] for name in changes.append}
        self._record(
            run_concurrently(self.spark, entry_updates), changes.notes, appended_parts
        )

    def adopt(self, table_paths: Mapping[str, str]) -> None:
        """Register existing Parquet paths as new tables. The files are read in place and never modified."""
        if existing_tables := [name for name in table_paths if name in self]:
            raise ValueError(f"{self.folder} already has {', '.join(existing_tables)}")
        table_paths = {
            name: qualify_path(self.spark, path) for name, path in table_paths.items()
        }
        schemas = run_concurrently(
            self.spark,
            {
                name: lambda path=path: self.spark.read.parquet(path).schema
                for name, path in table_paths.items()
            },
        )
        self._record(
            {
                name: self._entry(schemas[name], adopted=[path])
                for name, path in table_paths.items()
            },
            {},
            {},
        )

    def _write_part(
        self, name: str, df: DataFrame, partition_column: str | None = None
    ) -> tuple[list[str], bool]:
        """Write `df` to a new directory. Return the new parts (none if `df` is empty) and whether the output is small."""
        part = generate_unique_name(f"v{self.version + 1}")
        observation = Observation()
        path = f"{self.folder}/{name}/{part}"
        if partition_column:
            df.write.partitionBy(partition_column).parquet(path)
            return [
                f"{part}/{folder}" for folder in list_subfolders(self.spark, path)
            ], False
        write_parquet(df.observe(observation, count("*").alias("n_rows")), path)
        if n_rows := observation.get["n_rows"]:
            return [part], n_rows < SMALL_PART_ROWS
        file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
        file_system.delete(hadoop_path, True)
        return [], False

    def _with_parts(
        self, name: str, entry: dict[str, Any], new_parts: list[str], is_small: bool
    ) -> dict[str, Any]:
        """Return the manifest entry with `new_parts` added, first compacting its small parts if there are too many."""
        if len(small_parts := entry["small"]) >= MAX_SMALL_PARTS:
            compaction_result = self._write_part(
                name, self._scan(name, self._part_paths(name, small_parts)).coalesce(1)
            )
            large_parts = [part for part in entry["parts"] if part not in small_parts]
            entry = self._with_parts(
                name, entry | {"parts": large_parts, "small": []}, *compaction_result
            )
        return entry | {
            "parts": entry["parts"] + new_parts,
            "small": entry["small"] + (new_parts if is_small else []),
        }

    def _record(
        self,
        entries: Mapping[str, dict],
        notes: Mapping[str, Any],
        appended_parts: Mapping[str, list[str]],
    ) -> None:
        manifest = {
            "tables": {**self._tables, **entries},
            "notes": {**self.notes, **notes},
            "appended": appended_parts,
        }
        path = self._commit_path(self.version + 1)
        if not write_atomically_if_absent(
            self.spark,
            path,
            lambda temp_path: write_text(self.spark, temp_path, json.dumps(manifest)),
        ):
            raise FileExistsError(f"Another writer created {path} first")
        self.version, self._tables, self.notes = (
            self.version + 1,
            manifest["tables"],
            manifest["notes"],
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:010d}.json"

    def _state_at(self, version: int) -> dict[str, Any]:
        return json.loads(read_text(self.spark, self._commit_path(version)))

    def _part_paths(self, name: str, parts: Iterable[str]) -> list[str]:
        return [f"{self.folder}/{name}/{part}" for part in parts]

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        schema = self._schema(name)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _entry(self, schema: StructType, adopted: Iterable[str] = ()) -> dict[str, Any]:
        """Build the manifest entry for a table created or replaced in the next commit."""
        start_version = self.version + 1
        return {
            "schema": schema.jsonValue(),
            "since": start_version,
            "adopted": list(adopted),
            "parts": [],
            "small": [],
        }

    def _extended(self, name: str, incoming_schema: StructType) -> dict[str, Any]:
        """Return the manifest entry with `incoming_schema` merged in. New columns are allowed; type changes are not."""
        if name not in self:
            return self._entry(incoming_schema)
        merged_schema = build_schema(self._schema(name), incoming_schema)
        for column in self._schema(name):
            if (
                merged_schema[column.name].dataType.simpleString()
                != column.dataType.simpleString()
            ):
                raise TypeError(
                    f"{name}.{column.name} is stored as {column.dataType.simpleString()}"
                )
        return (
            self._entry(merged_schema)
            | self._tables[name]
            | {"schema": merged_schema.jsonValue()}
        )
