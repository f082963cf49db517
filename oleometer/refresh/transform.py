"""Rebuild the clean layer from the raw layer.

Series are recomputed in full, because a revised price affects every score whose window includes it and a revised
base month affects a venue's entire index. Data quality checks in this module only warn.
"""

import logging
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame

from oleometer.plans import audits, clean
from oleometer.refresh.steps import BuildState, StepResult, run_step
from oleometer.runtime import (
    SubmitFn,
    background_executor,
    materialize,
    run_concurrently,
)
from oleometer.schemas import MARKET_MONTH_KEYS, VENUE_MONTH_KEYS
from oleometer.sinks.table import Table
from oleometer.warehouse import RAW_TABLES, Warehouse

log = logging.getLogger(__name__)

CLEAN_KEYS = {
    "commodity_prices": MARKET_MONTH_KEYS,
    "currency_rates": VENUE_MONTH_KEYS,
    "monthly_supply": MARKET_MONTH_KEYS,
    "oil_index": MARKET_MONTH_KEYS,
    "all_spreads": MARKET_MONTH_KEYS,
}
# The steps that determine whether a run succeeds.
TRANSFORMS = ["commodity_prices", "currency_rates", "monthly_supply", "all_spreads"]


def read_market_months(
    warehouse: Warehouse, *, supply: bool = True, index: bool = True
) -> DataFrame:
    """Apply `clean.build_market_months` to the raw layer, without writing the clean tables first."""
    return clean.build_market_months(
        *warehouse.read_all("raw_prices", "raw_closes", "markets"),
        supply=warehouse.read("raw_supply") if supply else None,
        index=warehouse.read("raw_index") if index else None,
        settings=warehouse.settings,
    )


def _build_from_raw(
    warehouse: Warehouse, name: str, venue_months: Callable[[], DataFrame] | None = None
) -> DataFrame:
    read = warehouse.read
    settings = warehouse.settings
    get_monthly_quotes = venue_months or (
        lambda: clean.aggregate_monthly_quotes(read("raw_closes"))
    )
    builders = {
        "commodity_prices": lambda: clean.commodity_prices(
            read("raw_prices"), get_monthly_quotes(), read("markets")
        ),
        "currency_rates": lambda: clean.currency_rates(get_monthly_quotes(), settings),
        "monthly_supply": lambda: clean.monthly_supply(
            read("raw_supply"), read("raw_prices"), settings
        ),
        "oil_index": lambda: clean.build_oil_index(read("raw_index")),
        "all_spreads": lambda: clean.select_master_columns(
            read_market_months(warehouse)
        ),
    }
    return builders[name]()


def get_clean_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table("clean", name, CLEAN_KEYS[name])


def _upsert(
    warehouse: Warehouse, name: str, rows: DataFrame | None = None
) -> DataFrame:
    """Upsert `rows`, built from the raw layer by default, and log the null count of each measure."""
    rows = _build_from_raw(warehouse, name) if rows is None else rows
    null_metrics = {
        f"{column}_nulls": f"count_if({column} IS NULL)"
        for column, dtype in rows.dtypes
        if dtype == "double"
    }
    table = get_clean_table(warehouse, name)
    log.info("upserted into %s: %s", name, table.upsert_recomputed(rows, null_metrics))
    return table.read()


def _start_checks(
    warehouse: Warehouse, name: str, rows: DataFrame, submit: SubmitFn
) -> None:
    def report_missing_base_rates() -> None:
        warehouse.report(
            "venues_without_base",
            audits.venues_without_base(rows),
            "indices without a base month",
        )

    def report_unexpected_nulls() -> None:
        failed_df = audits.find_unexpected_nulls(rows, name, warehouse.settings)
        warehouse.report(
            f"{name}_null_counts",
            failed_df,
            f"series of {name} with an unexpected number of nulls",
        )

    def report_spot_checks() -> None:
        failed_df = audits.spot_checks(
            rows, warehouse.read("markets"), warehouse.settings
        ).filter("status != 'ok'")
        warehouse.report(
            "spot_checks",
            failed_df,
            "noted figures that the master table does not confirm",
        )

    checks = {
        "currency_rates": [report_missing_base_rates],
        "monthly_supply": [report_unexpected_nulls],
        "all_spreads": [report_spot_checks, report_unexpected_nulls],
    }
    for check in checks.get(name, []):
        submit(check)


def build_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Upsert one clean table directly from the raw layer, run its checks and return its contents."""
    clean_df = _upsert(warehouse, name)
    with background_executor(warehouse.spark) as submit:
        _start_checks(warehouse, name, clean_df, submit)
    return clean_df


def build_clean_layer(warehouse: Warehouse, submit_check: SubmitFn) -> list[StepResult]:
    """Upsert all five clean tables, building the master table from the four stored ones; return the step results.

    The index table only feeds the master table and is reported as part of that step. Nothing is written if the raw
    layer and settings are unchanged. Checks run through `submit_check` and may still be running on return.
    """
    tables = {name: get_clean_table(warehouse, name) for name in CLEAN_KEYS}
    build_state = BuildState(
        warehouse, "clean", [*RAW_TABLES, "markets"], list(tables.values())
    )
    if build_state.is_current():
        log.info("the clean layer is up to date")
        return [
            StepResult("transform", name, tables[name].metrics()["row_count"])
            for name in TRANSFORMS
        ]

    def run_transform(name: str, rows: Callable[[], DataFrame]) -> StepResult:
        def upsert_and_check() -> int:
            _start_checks(
                warehouse, name, _upsert(warehouse, name, rows()), submit_check
            )
            return tables[name].metrics()["row_count"]

        return run_step("transform", name, upsert_and_check)

    def build_master() -> DataFrame:
        clean_dfs = [tables[name].read() for name in TRANSFORMS[:-1]]
        return clean.all_spreads(
            *clean_dfs,
            index_future.result(),
            warehouse.read("markets"),
            warehouse.settings,
        )

    # Errors in shared dependencies are re-raised by the steps that wait on their futures.
    with background_executor(warehouse.spark, raising=False) as submit:
        quotes_future = submit(
            lambda: materialize(
                clean.aggregate_monthly_quotes(warehouse.read("raw_closes")),
                "venue_months",
            )
        )
        index_future = submit(_upsert, warehouse, "oil_index")
        futures = [
            submit(
                run_transform,
                name,
                partial(_build_from_raw, warehouse, name, quotes_future.result),
            )
            for name in TRANSFORMS[:-1]
        ]
    steps = [
        *(future.result() for future in futures),
        run_transform("all_spreads", build_master),
    ]
    if not any(step.error for step in steps):
        build_state.record()
    return steps


def get_or_build_tables(
    warehouse: Warehouse, names: Collection[str]
) -> dict[str, DataFrame]:
    """Return the stored clean tables by name, building any that do not exist yet."""

    def get_or_build(name: str) -> DataFrame:
        table = warehouse.table("clean", name)
        return table.read() if table.exists() else _upsert(warehouse, name)

    return dict(
        zip(
            names,
            run_concurrently(
                warehouse.spark, *(partial(get_or_build, name) for name in names)
            ),
        )
    )
