"""Incremental dashboard aggregates that handle out-of-order rows without rescanning history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hazeline.analytics.star import Star, mean, n_obs, subtotal_aggregates
from hazeline.functions.dates import time_key
from hazeline.functions.labels import particle_group
from hazeline.jobs.state import read_star_tables
from hazeline.operators.cleaning import line_readings, unpivot_bands
from hazeline.runtime.scratch import materialize, scratch_scope
from hazeline.schemas import (
    DATE,
    DIM_SITE,
    DOUBLE,
    FACT_TABLE,
    LONG,
    TEXT,
    build_schema,
)
from hazeline.sources.store import Changes, TableStore
from hazeline.streaming.runner import consume, follow_commits

MONTHLY_AOD_TABLE = "monthly_aod"
COUNTRY_TOTALS_TABLE = "country_totals"
SITE_TOTALS_TABLE = "site_totals"
# Commit metadata key for the last warehouse version included in the totals.
AGGREGATED_VERSION_KEY = "counted_version"

# Few partitions are needed: a century of data has only 3,600 groups, and tasks pre-aggregate before the shuffle.
_MONTHLY_STATE_PARTITIONS = 8
_MEASURES = ("aod_value", "angstrom_exponent")
_MONTHLY_SCHEMA = build_schema(
    year_month=TEXT, particle_group=TEXT, n_obs=LONG, aod_mean=DOUBLE
)
_KPI_SCHEMA = build_schema(
    country=TEXT,
    n_obs=LONG,
    n_enriched=LONG,
    n_sites=LONG,
    aod_mean=DOUBLE,
    angstrom_mean=DOUBLE,
    last_date=DATE,
)


def track_monthly_aod(
    raw_df: DataFrame, store: TableStore, *, follow: bool = False
) -> DataFrame:
    """Maintain mean AOD per month and particle group from a stream of raw observations, and return the current table.

    Totals are kept in Spark's state store. No watermark is needed because the number of months bounds the state size.
    """
    monthly_df = (
        line_readings(raw_df)
        .where("obs_date IS NOT NULL")
        .select(
            time_key(col("obs_date"), "month").alias("year_month"),
            particle_group(col("particle_type")).alias("particle_group"),
            "bands",
        )
        .transform(unpivot_bands)
        .groupBy("year_month", "particle_group")
        .agg(expr("count(*) AS n_obs"), expr("avg(aod_value) AS aod_mean"))
    )

    def process_micro_batch(totals_df: DataFrame) -> Changes:
        return Changes(replace={MONTHLY_AOD_TABLE: totals_df})

    consume(
        monthly_df,
        store,
        process_micro_batch,
        state_partitions=_MONTHLY_STATE_PARTITIONS,
        follow=follow,
    )
    return store.read(MONTHLY_AOD_TABLE, if_absent=_MONTHLY_SCHEMA)


def track_country_kpis(
    facts_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    store: TableStore,
    *,
    follow: bool = False
) -> DataFrame:
    """Maintain per-country KPIs from a stream of facts, and return the current table.

    Each micro-batch is aggregated by site id and merged into the stored site totals. Country KPIs are rolled up from
    those totals, so `n_sites` is exact without storing a set of site names per country.
    """
    consume(
        facts_df,
        store,
        lambda batch_df: _merge_fact_totals(
            {**dimensions, FACT_TABLE: batch_df}, store
        ),
        follow=follow,
    )
    return store.read(COUNTRY_TOTALS_TABLE, if_absent=_KPI_SCHEMA)


def track_warehouse_kpis(
    warehouse: TableStore, store: TableStore, *, follow: bool = False
) -> DataFrame:
    """Maintain the same KPIs as `track_country_kpis` from facts that other jobs commit to a warehouse.

    Only facts appended since the last refresh are read, unless the fact table was rewritten. The site dimension is
    rejoined on every refresh, so facts of a late-arriving site are still attributed to the correct country.
    """

    def refresh() -> None:
        aggregated_version = store.notes.get(AGGREGATED_VERSION_KEY, 0)
        if aggregated_version != warehouse.version:
            new_facts_df = warehouse.appended_since(FACT_TABLE, aggregated_version)
            tables = read_star_tables(warehouse) | (
                {} if new_facts_df is None else {FACT_TABLE: new_facts_df}
            )
            with scratch_scope(store.spark):
                changes = _merge_fact_totals(
                    tables, store, start_over=new_facts_df is None
                )
                store.commit(
                    changes | Changes(notes={AGGREGATED_VERSION_KEY: warehouse.version})
                )

    follow_commits(warehouse, refresh, follow=follow)
    return store.read(COUNTRY_TOTALS_TABLE, if_absent=_KPI_SCHEMA)


def _merge_fact_totals(
    tables: Mapping[str, DataFrame], store: TableStore, *, start_over: bool = False
) -> Changes:
    subtotals_df = Star.of(tables).tallies(
        [DIM_SITE.id, "is_enriched", "obs_date"], _MEASURES
    )
    subtotals_df = subtotals_df.selectExpr(
        "*", "IF(is_enriched = 1, n_facts, 0) AS n_enriched", "obs_date AS last_date"
    )
    if SITE_TOTALS_TABLE in store and not start_over:
        subtotals_df = subtotals_df.unionByName(
            store.read(SITE_TOTALS_TABLE), allowMissingColumns=True
        )
    n_enriched = expr("sum(n_enriched) AS n_enriched")
    last_date = expr("max(last_date) AS last_date")
    site_totals_df = materialize(
        subtotals_df.groupBy(DIM_SITE.id).agg(
            n_enriched, last_date, *subtotal_aggregates(_MEASURES)
        )
    )
    sites_df = (
        tables[DIM_SITE.name]
        .select(DIM_SITE.id, "site_name", "country")
        .dropDuplicates([DIM_SITE.id])
    )
    country_totals_df = (
        site_totals_df.join(sites_df, DIM_SITE.id, "left")
        .groupBy("country")
        .agg(
            n_obs(),
            n_enriched,
            expr("count(DISTINCT site_name) AS n_sites"),
            mean("aod_value", "aod_mean"),
            mean("angstrom_exponent", "angstrom_mean"),
            last_date,
        )
    )
    return Changes(
        replace={
            SITE_TOTALS_TABLE: site_totals_df,
            COUNTRY_TOTALS_TABLE: country_totals_df,
        }
    )
