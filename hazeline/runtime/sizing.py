"""Size checks for choosing an execution strategy from optimizer statistics, without triggering a Spark job."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a stored table, or a pessimistic figure after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    return _get_sql_conf(df).numShufflePartitions()


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether a stored table is so small that its scan may produce fewer tasks than there are cores."""
    min_split_bytes = _get_sql_conf(df).filesOpenCostInBytes()
    return (
        estimate_size_bytes(df)
        <= df.sparkSession.sparkContext.defaultParallelism * min_split_bytes
    )


def choose_partition_count(df: DataFrame) -> int:
    """Choose a partition count for a shuffle before a compute-heavy stage, where coalescing by size would idle cores.

    The count scales with table size, from one partition per core up to `spark.sql.shuffle.partitions`.
    """
    num_splits = estimate_size_bytes(df) // max(
        _get_sql_conf(df).filesOpenCostInBytes(), 1
    )
    return min(
        max(num_splits, df.sparkSession.sparkContext.defaultParallelism),
        get_shuffle_partitions(df),
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input before expensive per-row parsing. Large inputs already have enough splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if underutilizes_cores(df) and len(df.inputFiles()) < num_cores
        else df
    )


def _get_sql_conf(df: DataFrame) -> JavaObject:
    return df.sparkSession._jsparkSession.sessionState().conf()
