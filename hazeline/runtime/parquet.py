"""Write Parquet that a task can read back in bounded memory.

Spark decodes up to 4,096 rows at a time regardless of their size, but never more than one row group. When each row
holds a whole batch, 4,096 rows take about a gigabyte, so such tables are written with small row groups.
"""

from pyspark.sql import DataFrame

BATCHES_PER_ROW_GROUP = 128
# Columns that hold a whole batch, either as a JSON message payload or as a decoded array of facts.
_BATCH_COLUMNS = {"payload", "fact"}
_SMALL_ROW_GROUP_OPTIONS = {
    # Cap the row count too: the size limit counts compressed bytes, so it does not bound highly compressible batches.
    "parquet.block.row.count.limit": BATCHES_PER_ROW_GROUP,
    "parquet.block.size": 8 << 20,
    # By default Parquet buffers 100 rows before checking their size.
    "parquet.page.size.row.check.min": 1,
}


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write `rows` as Parquet to a new directory, using small row groups if each row holds a batch."""
    options = (
        {} if _BATCH_COLUMNS.isdisjoint(rows.columns) else _SMALL_ROW_GROUP_OPTIONS
    )
    rows.write.options(**options).parquet(path)
