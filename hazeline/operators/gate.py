"""Quality gate for warehouse loads. Scores are based on the fraction of rules passed, not of rows."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from hazeline.functions.parsing import iso_day
from hazeline.operators.batches import deduplicate_records, unpack_table
from hazeline.operators.joins import filter_history_by_keys
from hazeline.operators.rules import (
    check_batches,
    check_table,
    pass_ratio,
    rule_results,
)
from hazeline.operators.suites import BATCH_SUITES, EXTRACT_RULES
from hazeline.runtime.concurrency import run_concurrently
from hazeline.runtime.scratch import materialize
from hazeline.schemas import (
    DIM_DATE,
    DIM_WEATHER,
    FACT_TABLE,
    READING_DIMENSIONS,
    Dimension,
)

BATCH_THRESHOLD = 0.85
EXTRACT_THRESHOLD = 0.90
# Weather rows from rejected batches. They are sent only once, so they are retained for later batches to reference.
PENDING_WEATHER_TABLE = "held_weather"

RATIO_COLUMNS = {table: f"{table.removeprefix('dim_')}_ratio" for table in BATCH_SUITES}
VERDICT_COLUMNS = ("batch_id", *RATIO_COLUMNS.values(), "score", "approved")


def score_batches(batches: DataFrame, threshold: float = BATCH_THRESHOLD) -> DataFrame:
    """Add the rule `results`, each table's pass ratio, the mean ratio as `score`, and the `approved` flag."""
    return (
        check_batches(batches, BATCH_SUITES)
        .selectExpr(
            "*",
            *(
                f"{pass_ratio(table)} AS {name}"
                for table, name in RATIO_COLUMNS.items()
            ),
        )
        .selectExpr(
            "*",
            f"({' + '.join(RATIO_COLUMNS.values())}) / {len(RATIO_COLUMNS)} AS score",
        )
        .selectExpr("*", f"{_meets_threshold('score', threshold)} AS approved")
    )


def summarize_rule_failures(scored: DataFrame) -> DataFrame:
    """Count, per rule, the batches that were checked, that failed it, and that failed it and were rejected."""
    return (
        rule_results(scored, list(BATCH_SUITES), "approved")
        .groupBy("table_name", "column_name", "rule_name")
        .agg(
            expr("count(*) AS n_batches"),
            expr("count_if(NOT success) AS n_failed"),
            expr("count_if(NOT success AND NOT approved) AS n_rejected"),
            expr("sum(n_unexpected) AS n_unexpected"),
        )
    )


def select_rows_to_load(
    scored: DataFrame, stored: Mapping[str, DataFrame], *, just_keyed: bool = False
) -> dict[str, DataFrame]:
    """Return the rows to append to each warehouse table and the pending weather table, given the `stored` tables.

    Approved batches are deduplicated and loaded in full. Each dimension member is inserted once, from its first record.
    `scored` is read once per table, so it should be materialized. `just_keyed` skips deduplication, since facts
    with newly assigned keys are already unique.
    """
    approved = scored.where("approved")
    deduplicated = approved if just_keyed else deduplicate_records(approved, ["fact"])
    facts = unpack_table(deduplicated, "fact").drop("record_pos")
    tasks = {
        dimension.name: partial(
            _filter_new_members,
            _first_record_per_id(approved, dimension),
            dimension,
            stored,
        )
        for dimension in READING_DIMENSIONS
    }
    results = run_concurrently(
        scored.sparkSession,
        tasks
        | {"weather": partial(_split_approved_and_pending_weather, scored, stored)},
    )
    members = {
        dimension.name: _to_storage_schema(results[dimension.name], dimension)
        for dimension in READING_DIMENSIONS
    }
    return {FACT_TABLE: facts} | members | results["weather"]


def validate_extract(
    extract: DataFrame, threshold: float = EXTRACT_THRESHOLD
) -> DataFrame:
    """Validate a weather-enriched fine extract. Each rule result includes the overall `rules_passed` and `approved`."""
    results = check_table(extract, EXTRACT_RULES)
    return results.selectExpr(
        f"collect_list(struct({', '.join(results.columns)})) AS results",
        "int(count_if(success)) AS rules_passed",
    ).selectExpr(
        "inline(results)",
        "rules_passed",
        f"{_meets_threshold('rules_passed / array_size(results)', threshold)} AS approved",
    )


def audit_star(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the batch rules on each full stored table, casting dates to strings to match the batch wire format."""
    wire_tables = {
        **tables,
        DIM_DATE.name: tables[DIM_DATE.name].withColumn(
            "obs_date", expr("string(obs_date)")
        ),
    }
    suites = {
        FACT_TABLE if table == "fact" else table: rules
        for table, rules in BATCH_SUITES.items()
    }
    return reduce(
        DataFrame.union,
        (
            check_table(wire_tables[name], suites[name]).selectExpr(
                f"'{name}' AS table_name", "*"
            )
            for name in suites
        ),
    )


def _meets_threshold(ratio_expr: str, threshold: float) -> str:
    """Build the SQL threshold check, rounding to nine decimals so that floating-point error cannot fail an exact tie."""
    return f"round({ratio_expr}, 9) >= {threshold}D"


def _first_record_per_id(scored: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the first record for each id, with the `batch_id` and `approved` flag of its batch."""
    return (
        unpack_table(scored, dimension.name, "approved")
        .where(f"{dimension.id} IS NOT NULL")
        .groupBy(dimension.id)
        .agg(
            F.min(
                struct("batch_id", "record_pos", "approved", *dimension.columns)
            ).alias("first")
        )
        .select("first.*")
    )


def _to_storage_schema(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Select the dimension columns. Parse a string `obs_date` (null if malformed), keeping the original in `sent_date`."""
    rows = members.select(*dimension.columns)
    if dict(rows.dtypes).get("obs_date") != "string":
        return rows
    return rows.withColumns(
        {"obs_date": iso_day(col("obs_date")), "sent_date": col("obs_date")}
    )


def _filter_new_members(
    members: DataFrame,
    dimension: Dimension,
    stored: Mapping[str, DataFrame],
    *also: str,
) -> DataFrame:
    """Return the members whose id is neither in the stored dimension nor in any table named in `also`."""
    stored_ids = [
        stored[table].select(dimension.id)
        for table in (dimension.name, *also)
        if table in stored
    ]
    if not stored_ids:
        return members
    members, already_stored = filter_history_by_keys(
        reduce(DataFrame.union, stored_ids), members, [dimension.id]
    )
    return members.join(already_stored, dimension.id, "left_anti")


def _split_approved_and_pending_weather(
    scored: DataFrame, stored: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Split weather into rows to load and pending rows, which load once a fact in a later approved batch references them."""
    new_weather = materialize(
        _filter_new_members(
            _first_record_per_id(scored, DIM_WEATHER),
            DIM_WEATHER,
            stored,
            PENDING_WEATHER_TABLE,
        )
    )
    last_references = (
        scored.where("approved")
        .selectExpr(
            "batch_id", "explode(array_distinct(fact.id_weather)) AS id_weather"
        )
        .groupBy("id_weather")
        .agg(expr("max(batch_id) AS last_use"))
    )
    pending = new_weather.where("NOT approved")
    to_load = [
        new_weather.where("approved"),
        pending.join(last_references, "id_weather").where("last_use > batch_id"),
    ]
    if PENDING_WEATHER_TABLE in stored:
        _, referenced_pending = filter_history_by_keys(
            stored[PENDING_WEATHER_TABLE], last_references, ["id_weather"]
        )
        to_load.append(_filter_new_members(referenced_pending, DIM_WEATHER, stored))
    return {
        DIM_WEATHER.name: reduce(
            DataFrame.union, (_to_storage_schema(rows, DIM_WEATHER) for rows in to_load)
        ),
        PENDING_WEATHER_TABLE: pending.select(*DIM_WEATHER.columns),
    }
