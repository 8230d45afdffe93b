"""Convert between the two representations of a star schema.

*Wide facts* have one row per fact, with each dimension member as a struct column named after its dimension.
*Batches* have one row per `batch_id`, with the facts and the members they reference as arrays. A batch is one
message, so its size is bounded by the producer's batch size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.functions.arrays import sorted_distinct
from hazeline.schemas import DIM_WAVELENGTH, FACT, READING_DIMENSIONS, Dimension

IS_FINE = "particle_type = 'fine'"
# Optional wide-fact column that flags each reading's first fact. Its other facts share all members except wavelength.
IS_FIRST_FACT_COLUMN = "first_of_reading"

_EXTRACT_FIELDS = [
    *FACT.names,
    *(
        f"{dimension.name}.{name}"
        for dimension in READING_DIMENSIONS
        for name in dimension.attributes
    ),
]


def collect_sorted_records(
    fields: Sequence[str], order: str, where: str = "true"
) -> Column:
    """Aggregate the rows that match `where` into an array of structs of `fields`, sorted by `order`."""
    entry = f"struct({order} AS position, struct({', '.join(fields)}) AS record)"
    return F.expr(f"sort_array(collect_list(IF({where}, {entry}, NULL))).record")


def collect_fine_records() -> Column:
    """Aggregate a batch's wide facts into an array of fine-particle extract records."""
    return collect_sorted_records(_EXTRACT_FIELDS, "fact_id", where=IS_FINE)


def pack_batches(
    facts: DataFrame,
    fact_schema: StructType = FACT,
    dimensions: Sequence[Dimension] = READING_DIMENSIONS,
    order: str = "fact_id",
    **extra_aggregates: Column,
) -> DataFrame:
    """Group wide facts into batches, with facts sorted by `order` and members deduplicated and sorted by id."""
    member_exprs = {dimension.name: dimension.name for dimension in dimensions}
    if IS_FIRST_FACT_COLUMN in facts.columns:
        member_exprs |= {
            name: f"IF({IS_FIRST_FACT_COLUMN}, {name}, NULL)"
            for name in member_exprs
            if name != DIM_WAVELENGTH.name
        }
    return facts.groupBy("batch_id").agg(
        collect_sorted_records(fact_schema.names, order).alias("fact"),
        *(
            F.expr(f"sort_array(collect_set({expr})) AS {name}")
            for name, expr in member_exprs.items()
        ),
        *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
    )


def unpack_facts(
    batches: DataFrame, dimensions: Sequence[Dimension] = READING_DIMENSIONS
) -> DataFrame:
    """Explode batches into wide facts with `fact_pos`. Each member is the batch's first match on id, or null."""
    member_exprs = (
        f"get({dimension.name}, CAST(array_position({dimension.id}s, record.{dimension.id}) - 1 AS int))"
        f" AS {dimension.name}"
        for dimension in dimensions
    )
    id_exprs = (
        f"{dimension.name}.{dimension.id} AS {dimension.id}s"
        for dimension in dimensions
    )
    return _explode_records(batches.selectExpr("*", *id_exprs), "fact").selectExpr(
        "batch_id", "record_pos AS fact_pos", "record.*", *member_exprs
    )


def unpack_table(batches: DataFrame, table: str, *batch_columns: str) -> DataFrame:
    """Explode one table's records into rows, with `batch_id`, `record_pos` and any `batch_columns`."""
    return _explode_records(batches, table).selectExpr(
        "batch_id", *batch_columns, "record_pos", "record.*"
    )


def deduplicate_records(batches: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Remove exact duplicate records from `tables` within each batch."""
    return batches.withColumns(
        {table: F.expr(sorted_distinct(table)) for table in tables}
    )


def fine_extract(facts: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter wide facts to fine particles and flatten them to the 23 extract columns."""
    return facts.where(IS_FINE).selectExpr(*_EXTRACT_FIELDS, *extra_columns)


def nest_members(extract: DataFrame) -> DataFrame:
    """Rebuild wide facts by nesting an extract's flat columns into structs. A null id gives a null struct."""
    return extract.selectExpr(
        "*",
        *(
            f"IF({dimension.id} IS NULL, NULL, struct({', '.join(dimension.columns)})) AS {dimension.name}"
            for dimension in READING_DIMENSIONS
        ),
    )


def _explode_records(batches: DataFrame, table: str) -> DataFrame:
    # With a non-outer generator, the optimizer would infer a filter that evaluates the array two more times.
    return batches.selectExpr(
        "*", f"posexplode_outer({table}) AS (record_pos, record)"
    ).where("record_pos IS NOT NULL")
