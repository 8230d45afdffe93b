"""Query the star schema, joining only the dimensions that each query needs.

Duplicate fact rows are all counted, while dimensions are deduplicated by id across loads. A fact with a null or
unmatched foreign key gets null attributes (left join), unless a filter has made that dimension required (inner join).
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from hazeline.functions.dates import measured_at, time_key
from hazeline.functions.labels import particle_group
from hazeline.operators.joins import lookup_join
from hazeline.runtime.scratch import materialize
from hazeline.runtime.sizing import fits_broadcast
from hazeline.schemas import (
    DIM_DATE,
    DIM_WEATHER,
    ENRICHED_FACT,
    FACT_TABLE,
    READING_DIMENSIONS,
    WEATHER_MEASURES,
    Dimension,
)

WEATHER_KEY_NAMES = {
    "obs_date": "weather_date",
    "latitude": "weather_latitude",
    "longitude": "weather_longitude",
}
VIEW_COLUMNS = (
    *ENRICHED_FACT.names,
    *(name for dimension in READING_DIMENSIONS for name in dimension.attributes),
    *WEATHER_KEY_NAMES.values(),
    *WEATHER_MEASURES,
)


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions.

    `dimensions` and `required` are keyed by id column. A star without dimensions is a denormalized table.
    """

    facts: DataFrame
    dimensions: Mapping[str, DataFrame] = field(default_factory=dict)
    required: frozenset[str] = frozenset()

    @classmethod
    def of(
        cls, tables: Mapping[str, DataFrame], weather: Dimension = DIM_WEATHER
    ) -> "Star":
        """Build a star from the given warehouse tables. `weather` selects one of the two weather dimensions.

        Adds `particle_group` to the fact table and `year_month` to the date dimension.
        """
        dimensions = {
            dimension.id: tables[dimension.name]
            for dimension in (*READING_DIMENSIONS, weather)
            if dimension.name in tables
        }
        if DIM_DATE.id in dimensions:
            year_month = time_key(col("obs_date"), "month")
            dimensions[DIM_DATE.id] = dimensions[DIM_DATE.id].withColumn(
                "year_month", year_month
            )
        if weather.id in dimensions:
            dimensions[weather.id] = dimensions[weather.id].withColumnsRenamed(
                WEATHER_KEY_NAMES
            )
        return cls(
            tables[FACT_TABLE].withColumn(
                "particle_group", particle_group(col("particle_type"))
            ),
            dimensions,
        )

    def where(self, column: str, condition: Column) -> "Star":
        """Filter facts by a `condition` on `column`, pushing the filter down to the table that has the column."""
        if column in self.facts.columns:
            return replace(self, facts=self.facts.where(condition))
        id_column = self._owner(column)
        return self.with_members(id_column, self.dimensions[id_column].where(condition))

    def with_members(self, id_column: str, dim_df: DataFrame) -> "Star":
        """Replace a dimension with `dim_df` and keep only the facts that match it."""
        return replace(
            self, dimensions={**self.dimensions, id_column: dim_df}
        ).requiring(id_column)

    def requiring(self, *id_columns: str) -> "Star":
        """Mark these dimensions as required, so that facts without a match in them are dropped."""
        return replace(self, required=self.required | set(id_columns))

    def rows(self, *columns: str) -> DataFrame:
        """Return one row per fact, with the requested fact and dimension columns."""
        join_dims = self._needed(columns)
        fact_columns = [
            name for name in self.facts.columns if name in columns or name in join_dims
        ]
        df = self.facts.selectExpr(*fact_columns)
        small_dims, large_dims = _split_broadcastable(join_dims)
        if large_dims:
            # Filter on the small dimensions before the shuffle, but add their columns after it to keep rows narrow.
            filter_dims = {
                name: dim_df.select(name)
                for name, dim_df in small_dims.items()
                if name in self.required
            }
            df = self._attach(df, filter_dims | large_dims)
            small_dims = {
                name: dim_df
                for name, dim_df in small_dims.items()
                if len(dim_df.columns) > 1
            }
        return self._attach(df, small_dims).selectExpr(*columns)

    def view(self) -> DataFrame:
        """Return the denormalized view: one row per fact, with all attributes, `measured_at` and `particle_group`."""
        timestamp = measured_at(col("obs_date"), col("obs_time"))
        wide_df = self.rows(*VIEW_COLUMNS, "particle_group").withColumn(
            "measured_at", timestamp
        )
        return wide_df.selectExpr(*VIEW_COLUMNS, "measured_at", "particle_group")

    def stored(self, *columns: str) -> "Star":
        """Materialize these columns so that joins and filters run only once. A no-op if there are no dimensions."""
        if not self.dimensions:
            return self
        return Star(materialize(self.rows(*columns)))

    def tallies(
        self, group_columns: Sequence[str], measures: Sequence[str] = ()
    ) -> DataFrame:
        """Return partial sums and counts, to be grouped by any of `group_columns` and finalized by `n_obs` and `mean`.

        Broadcastable dimensions are joined to the facts directly. For the others, the facts are pre-aggregated
        by id, so that the join shuffles only the aggregates and high-volume stations do not cause skew.
        """
        small_dims, large_dims = _split_broadcastable(
            self._needed([*group_columns, *measures])
        )
        large_dim_columns = {
            name for dim_df in large_dims.values() for name in dim_df.columns
        }
        pre_agg_measures = [name for name in measures if name not in large_dim_columns]
        totals_df = _with_totals(
            self._attach(self.facts, small_dims).selectExpr("*", "1L AS n_facts"),
            pre_agg_measures,
        )
        if large_dims:
            pre_agg_keys = [
                name for name in group_columns if name not in large_dim_columns
            ]
            totals_df = totals_df.groupBy(*large_dims, *pre_agg_keys).agg(
                *subtotal_aggregates(pre_agg_measures)
            )
            joined_df = self._attach(totals_df, large_dims, totalled=True)
            totals_df = _with_totals(
                joined_df, [name for name in measures if name in large_dim_columns]
            )
        return totals_df.selectExpr(
            *group_columns, "n_facts", *_total_columns(measures)
        )

    def partials(self, group_columns: Sequence[str], *aggregates: Column) -> DataFrame:
        """Like `tallies`, for custom aggregates of fact columns: pre-aggregate by id, then join in `group_columns`."""
        join_dims = self._needed(group_columns)
        fact_columns = [
            name
            for name in group_columns
            if name in self.facts.columns and name not in join_dims
        ]
        return self._attach(
            self.facts.groupBy(*join_dims, *fact_columns).agg(*aggregates),
            join_dims,
            totalled=True,
        )

    def means(self, group_columns: Sequence[str], **measures: str) -> DataFrame:
        """Return `n_obs` and the named means per group, excluding facts with a null grouping key."""
        return (
            self.tallies(group_columns, list(measures.values()))
            .where(all_not_null(group_columns))
            .groupBy(*group_columns)
            .agg(
                n_obs(), *(mean(measure, alias) for alias, measure in measures.items())
            )
        )

    def _owner(self, column: str) -> str:
        for id_column, dim_df in self.dimensions.items():
            if column in dim_df.columns:
                return id_column
        raise KeyError(f"The star has no column {column}")

    def _needed(self, columns: Collection[str]) -> dict[str, DataFrame]:
        """Return the dimensions to join, each deduplicated by id and pruned to the requested columns."""
        fact_columns = set(self.facts.columns)
        dim_id_by_column = {
            name: self._owner(name) for name in columns if name not in fact_columns
        }
        return {
            id_column: dim_df.selectExpr(
                id_column,
                *(
                    name
                    for name, dim_id in dim_id_by_column.items()
                    if dim_id == id_column
                ),
            ).dropDuplicates([id_column])
            for id_column, dim_df in self.dimensions.items()
            if id_column in self.required or id_column in dim_id_by_column.values()
        }

    def _attach(
        self,
        df: DataFrame,
        dimensions: Mapping[str, DataFrame],
        *,
        totalled: bool = False,
    ) -> DataFrame:
        """Join `dimensions` to `df`.

        Hot key detection is skipped if `df` is pre-aggregated (`totalled`) by a single id. With several ids,
        each join key can still be skewed.
        """
        for id_column, dim_df in dimensions.items():
            how = "inner" if id_column in self.required else "left"
            if totalled and len(dimensions) == 1:
                df = df.join(dim_df, id_column, how)
            else:
                df = lookup_join(df, dim_df, [id_column], how, probe=self.facts)
        return df


def n_obs(name: str = "n_obs", condition: str = "true") -> Column:
    """Aggregate the output of `Star.tallies` into the number of facts that match `condition`."""
    return expr(f"coalesce(sum(IF({condition}, n_facts, 0)), 0) AS {name}")


def mean(measure: str, name: str) -> Column:
    """Aggregate the output of `Star.tallies` into the mean of a measure's non-null values, weighting facts equally."""
    return expr(f"try_divide(sum({measure}_sum), sum({measure}_count)) AS {name}")


def subtotal_aggregates(measures: Sequence[str]) -> list[Column]:
    """Return aggregates that roll up partial sums and counts under the same names, for two-stage aggregation."""
    return [
        expr(f"sum({name}) AS {name}")
        for name in ("n_facts", *_total_columns(measures))
    ]


def all_not_null(columns: Sequence[str]) -> str:
    """Return a SQL predicate that is true if none of the columns is null."""
    return " AND ".join(f"{name} IS NOT NULL" for name in columns) or "true"


def _split_broadcastable(
    dimensions: Mapping[str, DataFrame],
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split dimensions into those that are small enough to broadcast and the rest."""
    small_dims = {
        id_column: dim_df
        for id_column, dim_df in dimensions.items()
        if fits_broadcast(dim_df)
    }
    return small_dims, {
        id_column: dim_df
        for id_column, dim_df in dimensions.items()
        if id_column not in small_dims
    }


def _total_columns(measures: Sequence[str]) -> list[str]:
    return [
        f"{measure}_{suffix}" for measure in measures for suffix in ("sum", "count")
    ]


def _with_totals(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add sum and count columns for each measure, treating each row as `n_facts` facts with the same values."""
    return df.selectExpr(
        "*",
        *(f"{measure} * n_facts AS {measure}_sum" for measure in measures),
        *(
            f"IF({measure} IS NULL, 0L, n_facts) AS {measure}_count"
            for measure in measures
        ),
    )
