"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import hashlib
import posixpath
import uuid
from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name(prefix: str) -> str:
    """Append a UUID to `prefix` so that the name is unique across runs and retries."""
    return f"{prefix}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_file_fingerprints(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each file that Spark would read at `path` to a hash of its path, size and modification time."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fingerprints = {}
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        entry_path = status.getPath().toString()
        if posixpath.basename(entry_path).startswith(("_", ".")):
            continue
        if status.isDirectory():
            fingerprints |= get_file_fingerprints(spark, entry_path)
        else:
            fingerprints[entry_path] = _digest(
                f"{entry_path} {status.getLen()} {status.getModificationTime()}"
            )
    return fingerprints


def get_input_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file under `path` is added, removed or rewritten."""
    return _digest(" ".join(sorted(get_file_fingerprints(spark, path).values())))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_atomically_if_absent(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> bool:
    """Write `path` atomically. Return False without writing if it already exists.

    `write_fn` writes to a temporary sibling path that Spark's readers ignore, which is then renamed. This makes
    the write idempotent: a retry after a crash neither duplicates nor overwrites committed output.
    """
    fs, target_path = resolve_hadoop_path(spark, path)
    if fs.exists(target_path):
        return False
    temp_path = posixpath.join(
        posixpath.dirname(path.rstrip("/")), generate_unique_name("_draft")
    )
    write_fn(temp_path)
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], target_path
    ):
        raise FileExistsError(f"Another writer created {path} first")
    return True


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:32]
