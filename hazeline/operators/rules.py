"""Declarative data quality rules, evaluated per batch or over a whole table.

`not_null` checks every row; all other rules check only non-null values. A rule succeeds if at least
`required_percent` of the checked values are valid, or if there are no values to check.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hazeline.functions.arrays import count_duplicates


@dataclass(frozen=True)
class Rule:
    """A data quality rule on one column.

    `violation` is the SQL predicate suffix that matches invalid values, such as "IS NULL", or None for uniqueness.
    """

    column: str
    name: str
    violation: str | None
    required_percent: int = 100
    checks_nulls: bool = False


def not_null(column: str, required_percent: int = 100) -> Rule:
    return Rule(column, "not_null", "IS NULL", required_percent, checks_nulls=True)


def unique(column: str) -> Rule:
    """Require unique values. Every occurrence of a duplicated value counts as unexpected."""
    return Rule(column, "unique", None)


def between(
    column: str, low: float, high: float | None = None, required_percent: int = 100
) -> Rule:
    """Require values within an inclusive range, with no upper bound if `high` is None."""
    return Rule(
        column,
        "between",
        f"< {low}" if high is None else f"NOT BETWEEN {low} AND {high}",
        required_percent,
    )


def in_set(
    column: str, allowed_values: Sequence[str | int], required_percent: int = 100
) -> Rule:
    return Rule(
        column,
        "in_set",
        f"NOT IN ({', '.join(map(_sql_literal, allowed_values))})",
        required_percent,
    )


def matches(column: str, pattern: str, required_percent: int = 100) -> Rule:
    """Require the entire string to match a regular expression."""
    return Rule(
        column, "matches", f"NOT RLIKE {_full_match_pattern(pattern)}", required_percent
    )


def not_matches(
    column: str, pattern: str, required_percent: int = 100, name: str = "not_matches"
) -> Rule:
    """Require that the string is not a full match for a regular expression."""
    return Rule(column, name, f"RLIKE {_full_match_pattern(pattern)}", required_percent)


def not_blank(column: str, required_percent: int = 100) -> Rule:
    """Require a string that is neither empty nor only whitespace."""
    return not_matches(column, r"(?U)\s*", required_percent, name="not_blank")


def check_table(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule with `column_name`, `rule_name`, `n_checked`, `n_unexpected` and `success`.

    All row-level rules share one scan. Each uniqueness rule shuffles only the value counts of its own column.
    """
    row_level_exprs = [
        _result_struct(
            rule,
            f"count({'*' if rule.checks_nulls else rule.column})",
            f"count_if({rule.column} {rule.violation})",
        )
        for rule in rules
        if rule.violation
    ]
    result_dfs = (
        [df.selectExpr(f"array({', '.join(row_level_exprs)}) AS results")]
        if row_level_exprs
        else []
    )
    result_dfs += [_check_unique(df, rule) for rule in rules if not rule.violation]
    return _with_success(
        reduce(DataFrame.union, result_dfs).selectExpr("inline(results)")
    )


def check_batches(
    batches_df: DataFrame, suites: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Add a `results` column with the per-batch result of every rule for each table in `suites`.

    This is a projection, so it needs no shuffle regardless of the number of batches.
    """
    table_fields = (
        f"'{table}', array({', '.join(_check_records(table, rule) for rule in rules)})"
        for table, rules in suites.items()
    )
    return batches_df.selectExpr(
        "*", f"named_struct({', '.join(table_fields)}) AS results"
    )


def pass_ratio(table: str) -> str:
    """Return SQL for the fraction of a table's rules that succeed in a checked batch."""
    return f"array_size(filter(results.{table}, result -> {_success_condition('result.')})) / array_size(results.{table})"


def rule_results(
    checked_df: DataFrame, tables: Sequence[str], *batch_columns: str
) -> DataFrame:
    """Flatten results to one row per batch, non-empty table and rule, with the result columns of `check_table`."""
    table_structs = ", ".join(
        f"struct('{table}' AS table_name, IF(array_size({table}) > 0, results.{table}, NULL) AS outcomes)"
        for table in tables
    )
    passthrough_cols = ["batch_id", *batch_columns]
    return _with_success(
        checked_df.selectExpr(
            *passthrough_cols, f"inline(array({table_structs}))"
        ).selectExpr(*passthrough_cols, "table_name", "inline(outcomes)")
    )


def _check_unique(df: DataFrame, rule: Rule) -> DataFrame:
    value_counts_df = (
        df.where(f"{rule.column} IS NOT NULL")
        .groupBy(rule.column)
        .agg(expr("count(*) AS copies"))
    )
    result_expr = _result_struct(
        rule,
        "coalesce(sum(copies), 0)",
        "coalesce(sum(copies) FILTER (WHERE copies > 1), 0)",
    )
    return value_counts_df.selectExpr(f"array({result_expr}) AS results")


def _check_records(table: str, rule: Rule) -> str:
    values = f"{table}.{rule.column}"
    checked_values = values if rule.checks_nulls else f"array_compact({values})"
    if rule.violation:
        return _result_struct(
            rule,
            f"array_size({checked_values})",
            f"array_size(filter({values}, value -> value {rule.violation}))",
        )
    return _result_struct(
        rule, f"array_size({checked_values})", count_duplicates(values)
    )


def _result_struct(rule: Rule, n_checked: str, n_unexpected: str) -> str:
    return (
        f"struct('{rule.column}' AS column_name, '{rule.name}' AS rule_name, bigint({n_checked}) AS n_checked,"
        f" bigint({n_unexpected}) AS n_unexpected, {rule.required_percent} AS required_percent)"
    )


def _success_condition(prefix: str = "") -> str:
    """Return the SQL success predicate, using integer arithmetic so that a rate exactly at the threshold passes."""
    return f"100 * ({prefix}n_checked - {prefix}n_unexpected) >= {prefix}required_percent * {prefix}n_checked"


def _with_success(results_df: DataFrame) -> DataFrame:
    return results_df.selectExpr(
        "* EXCEPT (required_percent)", f"{_success_condition()} AS success"
    )


def _full_match_pattern(pattern: str) -> str:
    return _sql_literal(rf"^(?:{pattern})\z")


def _sql_literal(value: str | int) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)
