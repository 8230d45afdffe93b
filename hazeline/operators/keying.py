"""Build the star schema from batched readings: insert-only dimensions and facts with consecutive ids.

Surrogate keys follow arrival order, as defined by the `batch_id` column. They do not depend on Spark partitioning
or on the number of batches per run or trigger, so streaming and backfill produce the same tables.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, row_number, struct

from hazeline.functions.dates import calendar_parts
from hazeline.operators.batches import IS_FIRST_FACT_COLUMN
from hazeline.operators.cleaning import (
    label_wavelengths,
    unpivot_bands,
    with_valid_position,
)
from hazeline.operators.geocoding import geocode
from hazeline.operators.joins import equi_join, lookup_join
from hazeline.operators.numbering import NumberedRows, number_rows, running_total
from hazeline.runtime.concurrency import run_concurrently
from hazeline.runtime.sizing import choose_partition_count
from hazeline.schemas import (
    DIM_DATE,
    DIM_SITE,
    DIM_WAVELENGTH,
    FACT_TABLE,
    READING_DIMENSIONS,
    Dimension,
)

NATURAL_KEYS = {
    DIM_DATE.name: "obs_date",
    DIM_SITE.name: "site_name",
    DIM_WAVELENGTH.name: "wavelength_nm",
}
HAS_FACTS = "array_size(bands) > 0"


@dataclass(frozen=True)
class KeyRegistry:
    """Dimension members and surrogate keys assigned by earlier batches.

    `members` maps each dimension name to a table with one row per known natural key. `last_ids` maps each id
    column to the highest id assigned. Missing entries default to no members and a last id of 0.
    """

    members: Mapping[str, DataFrame] = field(default_factory=dict)
    last_ids: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class KeyedReadings:
    """Readings that have facts, with their `dim_date` and `dim_site` members attached as structs.

    `wavelengths` and the per-batch `fact_offsets` are used to expand the readings into facts, in `n_partitions`
    tasks. `new_members` and `last_ids` are the updates to apply to the registry.
    """

    readings: DataFrame
    wavelengths: DataFrame
    fact_offsets: DataFrame
    new_members: Mapping[str, DataFrame]
    last_ids: Mapping[str, int]
    n_partitions: int


def recover_registry(tables: Mapping[str, DataFrame]) -> KeyRegistry:
    """Rebuild the key registry from a stored star schema, or any subset of its tables.

    A natural key stored under several ids keeps the lowest. Counters resume after the highest id in use,
    including orphaned foreign keys in the fact table.
    """
    members, id_tables = {}, []
    for dimension in READING_DIMENSIONS:
        if dimension.name in tables:
            stored = tables[dimension.name]
            lowest_id_member = F.min(struct(*dimension.columns)).alias("member")
            members[dimension.name] = (
                stored.groupBy(NATURAL_KEYS[dimension.name])
                .agg(lowest_id_member)
                .select("member.*")
            )
            id_tables.append(stored.select(dimension.id))
    if FACT_TABLE in tables:
        id_tables.append(
            tables[FACT_TABLE].select(
                "fact_id", *(dimension.id for dimension in READING_DIMENSIONS)
            )
        )
    return KeyRegistry(members, get_max_ids(*id_tables))


def get_max_ids(first: DataFrame, *others: DataFrame) -> dict[str, int]:
    """Return the maximum of each id column across all tables that have it, or 0 if it has no values."""
    ids = first
    for other in others:
        ids = ids.unionByName(other, allowMissingColumns=True)
    return (
        ids.selectExpr(*(f"coalesce(max({name}), 0) AS {name}" for name in ids.columns))
        .first()
        .asDict()
    )


def new_dates(
    readings: DataFrame, registry: KeyRegistry = KeyRegistry()
) -> NumberedRows:
    """Assign ids to dates not yet in the registry. All readings without a valid date share one null-date member."""
    dates = (
        readings.where(HAS_FACTS)
        .groupBy("obs_date")
        .agg(expr("min(batch_id) AS first_batch"))
    )
    with_calendar = _filter_unregistered(DIM_DATE, dates, registry).withColumns(
        calendar_parts(col("obs_date"))
    )
    return _assign_ids(DIM_DATE, with_calendar, registry)


def new_wavelengths(
    readings: DataFrame, registry: KeyRegistry = KeyRegistry()
) -> NumberedRows:
    """Assign ids to measured wavelengths not yet in the registry."""
    wavelengths = (
        unpivot_bands(readings)
        .groupBy("wavelength_nm")
        .agg(expr("min(batch_id) AS first_batch"))
    )
    return _assign_ids(
        DIM_WAVELENGTH,
        label_wavelengths(_filter_unregistered(DIM_WAVELENGTH, wavelengths, registry)),
        registry,
    )


def new_sites(
    readings: DataFrame,
    borders: DataFrame | None,
    registry: KeyRegistry = KeyRegistry(),
) -> NumberedRows:
    """Assign ids to sites not yet in the registry. Each uses its first valid position, geocoded if `borders` is given."""
    sites = (
        with_valid_position(readings.where(HAS_FACTS))
        .groupBy("site_name")
        .agg(
            expr(
                "min(struct(batch_id AS first_batch, line_no, latitude, longitude, elevation)) AS first"
            )
        )
        .select(
            "site_name",
            "first.first_batch",
            "first.latitude",
            "first.longitude",
            "first.elevation",
        )
    )
    unregistered = _filter_unregistered(DIM_SITE, sites, registry)
    if borders is None:
        geocoded = unregistered.selectExpr(
            "*", "string(NULL) AS country", "string(NULL) AS continent"
        )
    else:
        geocoded = geocode(unregistered, borders)
    return _assign_ids(DIM_SITE, geocoded, registry)


def assign_surrogate_keys(
    readings: DataFrame,
    borders: DataFrame | None,
    registry: KeyRegistry = KeyRegistry(),
) -> KeyedReadings:
    """Extend the three dimensions and reserve a contiguous range of fact ids for each batch.

    `readings` is read several times, so it should be materialized.
    """
    readings_with_facts = readings.where(HAS_FACTS)
    batch_sizes = readings_with_facts.groupBy("batch_id").agg(
        expr("sum(array_size(bands)) AS n_facts")
    )
    last_fact_id = registry.last_ids.get("fact_id", 0)
    numbered = run_concurrently(
        readings.sparkSession,
        {
            DIM_DATE.id: partial(new_dates, readings, registry),
            DIM_SITE.id: partial(new_sites, readings, borders, registry),
            DIM_WAVELENGTH.id: partial(new_wavelengths, readings, registry),
            "fact_id": partial(
                running_total,
                batch_sizes,
                ["batch_id"],
                "n_facts",
                "facts_before",
                last_fact_id,
            ),
        },
    )
    new_members = {
        dimension.name: numbered[dimension.id].rows for dimension in READING_DIMENSIONS
    }
    dates, sites, wavelengths = (
        _build_member_index(dimension, new_members[dimension.name], registry)
        for dimension in READING_DIMENSIONS
    )
    # A site is registered in the first batch with a valid position for it; its facts in earlier batches get a null site.
    with_site = (
        lookup_join(
            readings_with_facts.drop("latitude", "longitude", "elevation"),
            sites,
            ["site_name"],
            null_safe=True,
        )
        .withColumn("dim_site", expr("IF(first_batch > batch_id, NULL, dim_site)"))
        .drop("first_batch", "site_name")
    )
    with_date = lookup_join(
        with_site,
        dates.drop("first_batch"),
        ["obs_date"],
        null_safe=True,
        probe=readings_with_facts,
    )
    return KeyedReadings(
        readings=with_date.drop("obs_date"),
        wavelengths=wavelengths.drop("first_batch"),
        fact_offsets=numbered["fact_id"].rows.select("batch_id", "facts_before"),
        new_members=new_members,
        last_ids={name: result.last for name, result in numbered.items()},
        n_partitions=choose_partition_count(readings),
    )


def expand_facts(keyed: KeyedReadings, readings: DataFrame | None = None) -> DataFrame:
    """Return one fact per reading and band, with the nine fact columns, `batch_id`, `line_no` and its dimension members.

    Within a batch, ids are ordered by band and then by line. Readings are repartitioned by batch before being
    exploded into facts, which shuffles fewer rows, and later per-batch steps reuse that partitioning. Pass
    `readings` to override `keyed.readings` with a version whose extra columns are carried into the facts.
    """
    readings = keyed.readings if readings is None else readings
    by_batch = readings.repartition(keyed.n_partitions, "batch_id").join(
        keyed.fact_offsets, "batch_id"
    )
    batch_window = Window.partitionBy("batch_id").orderBy("band_pos", "line_no")
    facts = unpivot_bands(
        by_batch.selectExpr("*", "bands[0].band_pos AS first_band")
    ).withColumns(
        {
            "fact_id": col("facts_before") + row_number().over(batch_window),
            IS_FIRST_FACT_COLUMN: expr("band_pos = first_band"),
        }
    )
    return (
        lookup_join(facts, keyed.wavelengths, ["wavelength_nm"])
        .selectExpr(
            "*",
            *(f"{dimension.name}.{dimension.id}" for dimension in READING_DIMENSIONS),
        )
        .drop("wavelength_nm", "band_pos", "first_band", "facts_before")
    )


def get_batch_members(keyed: KeyedReadings) -> DataFrame:
    """Return the dimension members each batch references, with their fact counts and whether they are new in that batch."""
    stack_args = ", ".join(
        f"'{dimension.name}', {dimension.id}" for dimension in READING_DIMENSIONS
    )
    counts = (
        expand_facts(keyed)
        .selectExpr(
            "batch_id",
            f"stack({len(READING_DIMENSIONS)}, {stack_args}) AS (dimension_name, member_id)",
        )
        .where("member_id IS NOT NULL")
        .groupBy("batch_id", "dimension_name", "member_id")
        .agg(expr("count(*) AS n_facts"))
    )
    dates, sites, wavelengths = (
        keyed.new_members[dimension.name].selectExpr(
            f"'{dimension.name}' AS dimension_name",
            f"{dimension.id} AS member_id",
            "first_batch",
        )
        for dimension in READING_DIMENSIONS
    )
    return lookup_join(
        counts, dates.union(sites).union(wavelengths), ["dimension_name", "member_id"]
    ).selectExpr(
        "batch_id",
        "dimension_name",
        "member_id",
        "n_facts",
        "first_batch <=> batch_id AS is_new",
    )


def _filter_unregistered(
    dimension: Dimension, candidates: DataFrame, registry: KeyRegistry
) -> DataFrame:
    if dimension.name not in registry.members:
        return candidates
    natural_key = NATURAL_KEYS[dimension.name]
    return equi_join(
        candidates,
        registry.members[dimension.name].select(natural_key),
        [natural_key],
        "left_anti",
        null_safe=True,
    )


def _assign_ids(
    dimension: Dimension, members: DataFrame, registry: KeyRegistry
) -> NumberedRows:
    sorted_members = members.orderBy(
        "first_batch", asc_nulls_last(NATURAL_KEYS[dimension.name])
    )
    rows, last_id = number_rows(
        sorted_members, dimension.id, after=registry.last_ids.get(dimension.id, 0)
    )
    return NumberedRows(rows.select(*dimension.columns, "first_batch"), last_id)


def _build_member_index(
    dimension: Dimension, new_members: DataFrame, registry: KeyRegistry
) -> DataFrame:
    """Build a lookup table from natural key to member struct. `first_batch` is null for already registered members."""
    members = new_members
    if dimension.name in registry.members:
        members = new_members.unionByName(
            registry.members[dimension.name].select(*dimension.columns),
            allowMissingColumns=True,
        )
    return members.selectExpr(
        NATURAL_KEYS[dimension.name],
        "first_batch",
        f"struct({', '.join(dimension.columns)}) AS {dimension.name}",
    )
