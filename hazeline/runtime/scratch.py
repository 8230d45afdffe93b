"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

Writing a result there cuts its lineage and lets it outlive any executor. Unlike an RDD checkpoint, a
Parquet table can be read column by column and tells the optimizer its true size.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from hazeline.runtime.folders import generate_unique_name, resolve_hadoop_path
from hazeline.runtime.parquet import write_parquet

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PACKED_ROWS = {
    # Rows may be large, and by default Parquet buffers 100 rows before checking their size.
    "parquet.page.size.row.check.min": 1,
    # Values are already compressed and do not repeat, so skip dictionary encoding and compression.
    "parquet.enable.dictionary": False,
    "compression": "none",
}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_folders: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. It is required on a cluster; local mode falls back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazeline-"))
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique output path in the shared directory for a job with no explicit destination."""
    return f"{shared_root(spark)}/{generate_unique_name(label)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and read them back, so later steps avoid recomputation."""
    return _materialize_in(_current_folder(rows.sparkSession), rows)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the SQL `aggregates` over them in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr(sql).alias(name) for name, sql in aggregates.items())
        )
    )
    return materialized, observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized inside the block when it exits, rather than at application shutdown.

    Yields a `materialize` function for results that must outlive the block.
    """
    materialize_in_parent = partial(_materialize_in, _current_folder(spark))
    folder = f"{_application_folder(spark)}/{generate_unique_name('scope')}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    token = _scope_folder.set(folder)
    try:
        yield materialize_in_parent
    finally:
        _scope_folder.reset(token)
        fs.delete(hadoop_path, True)


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files when it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def rolling_table(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function for repeated passes over packed rows that retains only the latest table.

    Each table is deleted once the next is written or the block exits. Within the block, each query's shuffle files
    are deleted when it finishes instead of waiting for garbage collection.
    """
    folder = f"{_application_folder(spark)}/{generate_unique_name('rolling')}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    written_paths: list[str] = []

    def materialize_next(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{generate_unique_name('table')}"
        rows.write.options(**_PACKED_ROWS).parquet(path)
        if written_paths:
            fs.delete(resolve_hadoop_path(spark, written_paths.pop())[1], True)
        written_paths.append(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        with shuffle_cleanup(spark):
            yield materialize_next
    finally:
        fs.delete(hadoop_path, True)


def _materialize_in(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{generate_unique_name('table')}"
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _application_folder(spark)


def _application_folder(spark: SparkSession) -> str:
    """Return this process's scratch directory, which is created on first use and deleted on exit."""
    root = shared_root(spark)
    if root not in _application_folders:
        folder = f"{root}/{generate_unique_name('scratch')}"
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders[root] = folder
    return _application_folders[root]
