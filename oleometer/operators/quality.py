"""Data quality checks. Each returns its results as rows, so failures are reported without stopping the pipeline."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from oleometer.functions.columns import (
    alias_expressions,
    quote_identifier,
    string_literal,
)
from oleometer.functions.text import map_codes
from oleometer.operators.reshape import union_with_source_label
from oleometer.operators.statistics import summarize_columns


@dataclass(frozen=True)
class Check:
    """A declarative check on one column. Create one with `unique`, `not_null` or `accepted_values`."""

    name: str
    column: str
    severity: str
    # Uniqueness checks set `keys`. Row-level checks set `breach`, a SQL predicate that matches invalid rows.
    keys: tuple[str, ...] = ()
    breach: str | None = None


def unique(column: str, within: Sequence[str] = ()) -> Check:
    """Create a check that reports one failure per duplicated non-null key."""
    return Check("unique", column, "error", keys=(*within, column))


def not_null(column: str) -> Check:
    """Create a check that reports one failure per row where the column is null."""
    return Check(
        "not_null", column, "error", breach=f"{quote_identifier(column)} IS NULL"
    )


def accepted_values(column: str, values: Sequence[str]) -> Check:
    """Create a check that reports one warning per distinct non-null value not in `values`."""
    values_sql = ", ".join(map(string_literal, values))
    return Check(
        "accepted_values",
        column,
        "warn",
        breach=f"{quote_identifier(column)} NOT IN ({values_sql})",
    )


def _find_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return a row of weight 1 per violation, plus a row of weight 0 per check so passing checks are reported."""

    def build_violation_sql(check: Check, weight: str, value: str = "NULL") -> str:
        labels = ", ".join(
            map(string_literal, (check.column, check.name, check.severity))
        )
        return f"{labels}, string({value}), {weight}"

    def stack_violations(
        source_df: DataFrame, violation_exprs: Sequence[str]
    ) -> DataFrame:
        columns = "column_name, check_name, severity, value, weight"
        return source_df.selectExpr(
            f"stack({len(violation_exprs)}, {', '.join(violation_exprs)}) AS ({columns})"
        )

    violation_dfs = [
        stack_violations(
            df.sparkSession.range(0, 1, numPartitions=1),
            [build_violation_sql(check, "0") for check in checks],
        )
    ]
    for check in checks:
        if check.keys:
            key_counts_df = (
                df.dropna(subset=check.keys)
                .groupBy(*check.keys)
                .agg(*alias_expressions(_rows="count(*)"))
            )
            violation_dfs.append(
                stack_violations(
                    key_counts_df.filter("_rows > 1"), [build_violation_sql(check, "1")]
                )
            )
    row_checks = [check for check in checks if check.breach]
    if row_checks:
        invalid_df = df.filter(" OR ".join(check.breach for check in row_checks))
        violation_exprs = [
            build_violation_sql(
                check, f"int({check.breach})", quote_identifier(check.column)
            )
            for check in row_checks
        ]
        violation_dfs.append(
            stack_violations(invalid_df, violation_exprs).filter("weight = 1")
        )
    return reduce(DataFrame.unionByName, violation_dfs)


def run_checks(
    tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return the number of `failures` per table and check. All row-level checks on a table share one scan."""
    violations_df = union_with_source_label(
        {name: _find_violations(tables[name], checks[name]) for name in checks},
        "table_name",
    )
    check_keys = ["table_name", "column_name", "check_name", "severity"]
    # Violations with the same non-null value count as one failure; the rest are counted individually.
    per_value_df = violations_df.groupBy(*check_keys, "value").agg(
        *alias_expressions(failures="if(value IS NULL, sum(weight), 1)")
    )
    totals_df = per_value_df.groupBy(*check_keys).agg(
        *alias_expressions(failures="sum(failures)")
    )
    return totals_df.selectExpr(
        *check_keys[:-1], "failures", "severity", "failures = 0 AS passed"
    )


def check_null_counts(
    df: DataFrame, expected_counts: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Check that each series and column has exactly the expected null count; too few nulls also fails."""
    counts_df = summarize_columns(
        df, list(expected_counts), {"null_count": "count(*) - count({x})"}, by
    )
    comparison_df = counts_df.withColumn(
        "expected_nulls", map_codes("column_name", expected_counts).cast("bigint")
    )
    return comparison_df.selectExpr("*", "null_count = expected_nulls AS passed")


def check_spot_values(
    df: DataFrame, expected_df: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Spot-check `df` against `expected_df`, which holds the keys, a column name `measure` and its value `noted`.

    Return each expected row with `actual`, `delta` and a `status`: `no_month` if no row matches, `no_measure`
    if no double column has that name, `ok` if within the tolerance, and `mismatch` otherwise.
    """
    measures = [column for column, dtype in df.dtypes if dtype == "double"]
    map_entries_sql = ", ".join(
        f"{string_literal(measure)}, {quote_identifier(measure)}"
        for measure in measures
    )
    # `expected_df` is small, but an outer join cannot broadcast its outer side, so pre-filter with a semi join.
    matched_df = df.join(expected_df.select(*keys), list(keys), "left_semi")
    joined_df = expected_df.join(
        matched_df.selectExpr(
            *map(quote_identifier, [*keys, *measures]), "true AS _found"
        ),
        list(keys),
        "left",
    )
    comparison_df = joined_df.selectExpr(
        "*", f"try_element_at(map({map_entries_sql}), measure) AS actual"
    )
    return comparison_df.selectExpr(
        *map(quote_identifier, expected_df.columns),
        "actual",
        "abs(actual - noted) AS delta",
        f"""CASE
            WHEN _found IS NULL THEN 'no_month'
            WHEN measure IS NULL OR measure NOT IN ({", ".join(map(string_literal, measures))}) THEN 'no_measure'
            WHEN abs(actual - noted) <= {tolerance}d THEN 'ok'
            ELSE 'mismatch'
        END AS status""",
    )


def audit_keys(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Return one row counting null, distinct and duplicate keys, and keys with conflicting `measure` values."""
    key_stats_df = df.groupBy(*keys).agg(
        *alias_expressions(
            copies="count(*)",
            conflicts=f"min({quote_identifier(measure)}) < max({quote_identifier(measure)})",
            whole=" AND ".join(f"{quote_identifier(key)} IS NOT NULL" for key in keys),
        )
    )
    return key_stats_df.agg(
        *alias_expressions(
            row_count="coalesce(sum(copies), 0)",
            null_key_rows="coalesce(sum(if(whole, 0, copies)), 0)",
            distinct_keys="count_if(whole)",
            repeated_keys="count_if(whole AND copies > 1)",
            conflicting_keys="count_if(whole AND conflicts)",
            most_rows_per_key="coalesce(max(if(whole, copies, 0)), 0)",
        )
    ).selectExpr("*", "repeated_keys = 0 AS passed")


def row_counts(
    tables: Mapping[str, DataFrame], aggregates: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the `row_count` and any additional SQL aggregates for each table, including empty tables."""
    agg_exprs = alias_expressions(row_count="count(*)", **(aggregates or {}))
    return union_with_source_label(
        {name: df.agg(*agg_exprs) for name, df in tables.items()}, "table_name"
    )


def check_row_counts(tables: Mapping[str, DataFrame], spine: DataFrame) -> DataFrame:
    """Compare each table's row count with the spine it was joined to, to detect dropped or duplicated rows."""
    comparison_df = row_counts(tables).withColumn(
        "spine_rows", spine.selectExpr("count(*)").scalar()
    )
    return comparison_df.selectExpr("*", "row_count = spine_rows AS passed")
