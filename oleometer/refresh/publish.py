"""Publish the reporting layer to the catalog: staging views over the clean tables, and the mart tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from oleometer.plans import marts
from oleometer.plans.staging import STAGING_VIEWS, staging_expressions
from oleometer.refresh.steps import BuildState
from oleometer.refresh.transform import CLEAN_KEYS, read_market_months
from oleometer.runtime import background_executor
from oleometer.settings import Settings
from oleometer.sinks.catalog import publish_view
from oleometer.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MartSpec:
    """A mart's build function over the wide monthly table, and the optional sources it requires."""

    build: Callable[[DataFrame, Settings], DataFrame]
    supply: bool = False
    index: bool = False


MARTS = {
    "mart_policy_tracker": MartSpec(marts.build_policy_tracker, supply=True),
    "mart_demand_signal": MartSpec(marts.build_demand_signal, index=True),
    "mart_substitution": MartSpec(lambda months, _: marts.build_substitution(months)),
    "mart_summary": MartSpec(marts.build_summary, supply=True, index=True),
}


def publish_staging(warehouse: Warehouse, view_name: str) -> DataFrame:
    """Publish a staging view and its already written clean table, then read the view from the catalog."""
    source_table = STAGING_VIEWS[view_name]
    qualified_name = warehouse.catalog_name("clean", view_name)
    columns = warehouse.publish("clean", source_table).columns
    publish_view(
        warehouse.spark,
        qualified_name,
        warehouse.catalog_name("clean", source_table),
        staging_expressions(columns),
    )
    return warehouse.spark.table(qualified_name)


def publish_mart(
    warehouse: Warehouse, name: str, months: DataFrame | None = None
) -> DataFrame:
    """Fully rebuild a mart from `months`, or from the raw layer if omitted, and return the published table."""
    spec = MARTS[name]
    if months is None:
        months = read_market_months(warehouse, supply=spec.supply, index=spec.index)
    metrics = warehouse.table("mart", name).replace(
        spec.build(months, warehouse.settings)
    )
    log.info("rebuilt %s with %d rows", name, metrics["row_count"])
    return warehouse.publish("mart", name)


def publish_reporting_layer(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the stored clean tables, staging views and marts; return the views and marts by name.

    Marts are published without a rebuild if the master table and settings are unchanged.
    """
    master_table = warehouse.table("clean", "all_spreads")
    build_state = BuildState(
        warehouse,
        "mart",
        [],
        [master_table, *(warehouse.table("mart", name) for name in MARTS)],
    )
    if is_current := build_state.is_current():
        publish_mart_fn = partial(warehouse.publish, "mart")
    else:
        publish_mart_fn = partial(
            publish_mart,
            warehouse,
            months=marts.build_mart_input(master_table.read(hidden=True)),
        )
    with background_executor(warehouse.spark) as submit:
        futures = {
            view_name: submit(publish_staging, warehouse, view_name)
            for view_name in STAGING_VIEWS
        }
        futures |= {name: submit(publish_mart_fn, name) for name in MARTS}
        for name in CLEAN_KEYS.keys() - STAGING_VIEWS.values():
            submit(warehouse.publish, "clean", name)
    if not is_current:
        build_state.record()
    return {name: future.result() for name, future in futures.items()}
