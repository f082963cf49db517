"""Orchestrate the monthly refresh in full, extract-only or transform-only mode."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oleometer.functions.columns import alias_expressions, quote_identifier
from oleometer.functions.dates import format_period
from oleometer.operators.quality import check_row_counts, row_counts, run_checks
from oleometer.operators.reshape import union_with_source_label
from oleometer.plans.audits import SOURCE_CHECKS, build_mart_checks
from oleometer.refresh.load import LoadResult, load_all
from oleometer.refresh.publish import MARTS, publish_reporting_layer
from oleometer.refresh.steps import StepResult, run_step
from oleometer.refresh.transform import CLEAN_KEYS, build_clean_layer, get_clean_table
from oleometer.runtime import background_executor
from oleometer.warehouse import Warehouse

log = logging.getLogger(__name__)

FAILED = "failed"
RUN_REPORT_SCHEMA = (
    "run_no int, stage string, step_name string, row_count bigint, status string, run_status string,"
    " step_seconds double, run_seconds double, error string"
)


class RunMode(StrEnum):
    """Which pipeline stages to run."""

    # Run all stages.
    FULL = "full"
    # Load the landed downloads into the raw layer, and stop.
    EXTRACT_ONLY = "extract-only"
    # Rebuild everything from the existing raw layer, without reading any landed downloads.
    TRANSFORM_ONLY = "transform-only"


@dataclass(frozen=True)
class RunResult:
    """A run's step results, duration and summary rows. Summaries are keyed by the report they are stored in."""

    steps: Sequence[StepResult]
    seconds: float
    summaries: Mapping[str, list[dict[str, Any]]]

    @property
    def failures(self) -> list[StepResult]:
        """The steps that fail the run. Extract and load failures are non-fatal because the raw layer stays usable."""
        return [
            step
            for step in self.steps
            if step.stage not in ("extract", "load") and step.status != "ok"
        ]

    @property
    def failed(self) -> bool:
        return bool(self.failures)

    @property
    def status(self) -> str:
        return FAILED if self.failed else "succeeded"

    def hand_over(self, read_output: Callable[[], DataFrame]) -> DataFrame:
        """Return an output table with `run_status` column metadata, or re-raise the first fatal step error."""
        for step in self.failures:
            if step.error:
                raise step.error
        df = read_output()
        return df.withMetadata(df.columns[0], {"run_status": self.status})


def run_status(df: DataFrame) -> str | None:
    """Return `succeeded` or `failed` from a job result's metadata, or None if the job is not a refresh."""
    return df.schema[0].metadata.get("run_status")


def refresh(
    warehouse: Warehouse,
    mode: RunMode = RunMode.FULL,
    *,
    marts: bool = True,
    tests: bool = True,
) -> RunResult:
    """Refresh the warehouse and append the run to the `runs` report, even if it fails.

    If `marts` is false, the run stops after the clean layer. Source failures and failed `tests` are only reported.
    The run fails if a transform is empty or raises, or if a mart or summary cannot be written.
    """
    start_time = time.perf_counter()
    steps = []
    summaries = {}
    report_futures = []

    def write_summary(
        name: str, build_summary: Callable[..., DataFrame], *args: Any
    ) -> int:
        summaries[name] = warehouse.summarize(name, build_summary(*args))
        return len(summaries[name])

    with background_executor(warehouse.spark, raising=False) as submit:

        def submit_summary(name: str, *summary_args: Any) -> None:
            report_futures.append(
                submit(
                    run_step,
                    "report",
                    name,
                    partial(write_summary, name, *summary_args),
                )
            )

        def publish() -> int:
            published_dfs = publish_reporting_layer(warehouse)
            if tests:
                submit_summary(
                    "mart_tests",
                    run_checks,
                    published_dfs,
                    build_mart_checks(warehouse.settings),
                )
            write_summary("publish_summary", summarize_published_tables, published_dfs)
            return sum(
                row["row_count"]
                for row in summaries["publish_summary"]
                if row["layer"] == "mart"
            )

        if mode != RunMode.TRANSFORM_ONLY:
            loads = load_all(warehouse)
            steps += [step for load in loads for step in load.steps]
            submit_summary("load_summary", load_summary, warehouse, loads)
        transform_steps = (
            [] if mode == RunMode.EXTRACT_ONLY else build_clean_layer(warehouse, submit)
        )
        steps += transform_steps
        if transform_steps and not any(step.error for step in transform_steps):
            clean = {
                name: get_clean_table(warehouse, name).read() for name in CLEAN_KEYS
            }
            submit_summary("transform_summary", summarize_clean_tables, clean)
            if tests:
                spine_aligned_dfs = {
                    name: clean[name]
                    for name in ("commodity_prices", "monthly_supply", "all_spreads")
                }
                submit_summary(
                    "row_counts",
                    check_row_counts,
                    spine_aligned_dfs,
                    warehouse.read("raw_prices"),
                )
            if tests and marts:
                submit_summary("source_tests", run_checks, clean, SOURCE_CHECKS)
            if marts:
                steps.append(run_step("publish", "marts", publish))

    steps += [future.result() for future in report_futures if future.result().error]
    result = RunResult(steps, time.perf_counter() - start_time, summaries)
    _record_run(warehouse, result)
    return result


def _record_run(warehouse: Warehouse, result: RunResult) -> None:
    """Log a run's steps and status, and store them under the next run number."""
    for step in result.steps:
        log.info(
            "%s %s: %s, %d rows in %.1f s",
            step.stage,
            step.name,
            step.status,
            step.row_count,
            step.seconds,
        )
    failure_details = "".join(
        f"; {step.name} is {step.status}" for step in result.failures
    )
    level = logging.ERROR if result.failed else logging.INFO
    log.log(
        level,
        "the run %s after %.1f s%s",
        result.status,
        result.seconds,
        failure_details,
    )

    runs_table = warehouse.table("reports", "runs")
    run_no = runs_table.metrics().get("last_run", 0) + 1
    rows = [
        (run_no, step.stage, step.name, step.row_count, step.status, result.status)
        + (step.seconds, result.seconds, step.message)
        for step in result.steps
    ]
    schema = StructType.fromDDL(RUN_REPORT_SCHEMA)
    df = warehouse.spark.createDataFrame(
        pa.table(list(zip(*rows)), schema=to_arrow_schema(schema)), schema
    )
    runs_table.replace(
        (runs_table.read().union(df) if runs_table.exists() else df).coalesce(1),
        {"last_run": "max(run_no)"},
    )


def load_summary(warehouse: Warehouse, loads: Sequence[LoadResult]) -> DataFrame:
    """Return each raw table's row counts before and after the load, its load metrics and any error."""
    summary_dfs = {
        load.table_name: warehouse.raw_table(load.table_name)
        .read()
        .agg(
            *alias_expressions(
                rows_before=f"count(*) - {load.rows_inserted}",
                rows_inserted=f"{load.rows_inserted}L",
                rows_replaced=f"{load.rows_replaced}L",
                rows_after="count(*)",
                batches_rejected=f"{load.batches_rejected}L",
                status=(
                    "'loaded'"
                    if load.rows_inserted or load.rows_replaced
                    else "'skipped'"
                ),
            ),
            lit(load.error).cast("string").alias("error"),
        )
        for load in loads
    }
    return union_with_source_label(summary_dfs, "table_name")


def summarize_clean_tables(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Return each clean table's row count, series count, date range and status (`ok` or `empty`)."""
    key_dfs = {
        name: df.select(CLEAN_KEYS[name]).toDF("series_id", "month_date")
        for name, df in clean.items()
    }
    date_range_exprs = {
        "first_month": "min(month_date)",
        "last_month": "max(month_date)",
    }
    counts_df = row_counts(
        key_dfs, {"series_count": "count(DISTINCT series_id)", **date_range_exprs}
    )
    formatted_df = counts_df.withColumns(
        {column: format_period(column) for column in date_range_exprs}
    )
    return formatted_df.selectExpr("*", "if(row_count = 0, 'empty', 'ok') AS status")


def summarize_published_tables(published_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the layer, type, row and column counts, and date range of each published view and mart.

    A view only evaluates casts for the columns a query reads. Counting every view column forces all casts, so
    an invalid value fails here rather than in a dashboard.
    """

    def build_row_count_expr(name: str, df: DataFrame) -> str:
        count_columns = (
            ["*"] if name in MARTS else ["*", *map(quote_identifier, df.columns)]
        )
        return "array_max(array({}))".format(
            ", ".join(f"count({column})" for column in count_columns)
        )

    summary_dfs = {
        name: df.agg(
            *alias_expressions(
                layer="'mart'" if name in MARTS else "'clean'",
                kind="'table'" if name in MARTS else "'view'",
                row_count=build_row_count_expr(name, df),
                column_count=str(len(df.columns)),
                first_month="min(month_date)",
                last_month="max(month_date)",
            )
        )
        for name, df in published_dfs.items()
    }
    return union_with_source_label(summary_dfs, "object_name")
