"""Upsert landed downloads into the raw layer. Raw rows are never deleted.

Each raw row stores the ID of its source download and is only overwritten by the same or a newer download. Loads
are therefore idempotent, and the result does not depend on their order or batching.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from oleometer.operators.deduplicate import keep_latest
from oleometer.plans import archives, batches, quotes
from oleometer.refresh import extract
from oleometer.refresh.steps import BuildState, StepResult, run_step
from oleometer.runtime import materialize, run_concurrently
from oleometer.schemas import VENUE_DAY_KEYS
from oleometer.settings import Settings
from oleometer.warehouse import RAW_TABLES, Warehouse

log = logging.getLogger(__name__)


@dataclass
class LoadResult:
    """Load metrics and step results for one raw table."""

    table_name: str
    rows_inserted: int = 0
    rows_replaced: int = 0
    batches_rejected: int = 0
    steps: list[StepResult] = field(default_factory=list)

    @property
    def error(self) -> str | None:
        return next((step.message for step in self.steps if step.error), None)


def validate_batch(
    warehouse: Warehouse, extracted: DataFrame, kind: str
) -> tuple[DataFrame, int]:
    """Validate the keys of each monthly file; return the rows to upsert and the number of files rejected."""
    report = warehouse.report(
        f"unloadable_{kind}_files",
        batches.unloadable_files(extracted),
        f"{kind} files that are empty or hold a month twice",
        {"rejected": "count_if(status = 'rejected')"},
    )
    return (
        batches.combined_batch(extracted, report.findings),
        report.metrics["rejected"],
    )


def build_price_batch(warehouse: Warehouse, workbooks_df: DataFrame) -> DataFrame:
    """Build the raw price upsert batch from workbooks, reporting any invalid files."""
    return validate_batch(
        warehouse, extract.price_rows(warehouse, workbooks_df), "price"
    )[0]


def _upsert(warehouse: Warehouse, load: LoadResult, batch: DataFrame) -> None:
    result = warehouse.raw_table(load.table_name).upsert_unique(
        batch, version=RAW_TABLES[load.table_name].version
    )
    log.info(
        "upserted %d rows into %s, %d of them new",
        result.rows,
        load.table_name,
        result.inserted,
    )
    load.rows_inserted, load.rows_replaced = result.inserted, result.updated


def _upsert_files(
    kind: str, warehouse: Warehouse, load: LoadResult, extracted: DataFrame
) -> None:
    """Validate and upsert price workbooks or index files, treating each file as one batch."""
    batch, load.batches_rejected = validate_batch(warehouse, extracted, kind)
    _upsert(warehouse, load, batch)


def _upsert_closes(
    warehouse: Warehouse, load: LoadResult, daily_quotes_df: DataFrame
) -> None:
    """Upsert extracted quotes. The latest download per venue and day overwrites the whole row, including nulls."""
    _upsert(warehouse, load, keep_latest(daily_quotes_df, VENUE_DAY_KEYS, "fetch_id"))


def _upsert_feed(warehouse: Warehouse, load: LoadResult, feed_df: DataFrame) -> None:
    """Upsert the latest daily quotes directly from the quote feed, using a single aggregation."""
    _upsert(warehouse, load, quotes.build_daily_batch(feed_df, warehouse.settings))


def _upsert_supply(
    warehouse: Warehouse, load: LoadResult, volumes_df: DataFrame
) -> None:
    """Upsert supply volumes for all markets that match on country and commodity, and report unmatched markets."""
    annual_df = archives.pivot_annual_volumes(volumes_df, warehouse.settings)
    markets_df = warehouse.read("markets")
    unmatched_df = archives.unserved_markets(annual_df, markets_df)
    run_concurrently(
        warehouse.spark,
        partial(
            _upsert, warehouse, load, archives.build_market_batch(annual_df, markets_df)
        ),
        partial(
            warehouse.report,
            "unserved_markets",
            unmatched_df,
            "markets without rows in this load's archives",
        ),
        partial(extract.report_irregular_archives, warehouse, volumes_df),
    )


@dataclass(frozen=True)
class Source:
    """A source definition: its name in reports, its landing table, and its decode, extract and upsert functions."""

    name: str
    landed: str
    decode: Callable[[Warehouse, DataFrame], DataFrame]
    extracted_rows: Callable[[DataFrame, Settings], DataFrame]
    upsert: Callable[[Warehouse, LoadResult, DataFrame], None]


def _filter_kept_rows(decoded_df: DataFrame, _: Settings) -> DataFrame:
    return batches.kept_rows(decoded_df)


SOURCES = {
    "raw_prices": Source(
        "oil_prices",
        "price_workbooks",
        extract.price_rows,
        _filter_kept_rows,
        partial(_upsert_files, "price"),
    ),
    "raw_closes": Source(
        "daily_quotes",
        "quote_feed",
        extract.daily_quotes,
        lambda df, _: df,
        _upsert_closes,
    ),
    "raw_supply": Source(
        "annual_supply",
        "supply_archives",
        extract.extract_supply_volumes,
        archives.pivot_annual_volumes,
        _upsert_supply,
    ),
    "raw_index": Source(
        "oil_index",
        "index_files",
        extract.extract_index_rows,
        _filter_kept_rows,
        partial(_upsert_files, "index"),
    ),
}
# Quotes need no decoding, so loads that skip the extracted row count can also skip materializing them.
_SOURCES_WITHOUT_COUNTS = SOURCES | {
    "raw_closes": replace(
        SOURCES["raw_closes"], decode=lambda _, df: df, upsert=_upsert_feed
    )
}


class _Loader:
    """Runs the decode and upsert steps for a raw table's unprocessed downloads."""

    def __init__(self, warehouse: Warehouse, name: str, source: Source):
        self.load = LoadResult(name)
        self._warehouse = warehouse
        self._source = source
        self._download_id = RAW_TABLES[name].version
        self._seen = warehouse.table("raw", f"{name}_downloads")
        self._basis = BuildState(
            warehouse, name, ["markets"] if name == "raw_supply" else [], [self._seen]
        )
        self._downloads = self._decoded = None

    def decode(self) -> None:
        landed_df = self._warehouse.read(self._source.landed)
        settings = self._warehouse.settings
        if settings.warehouse_dir and settings.only_new_downloads:
            # Track row counts so that a partially landed download is reprocessed when more rows arrive.
            self._downloads = materialize(
                landed_df.groupBy(self._download_id).count(), "downloads"
            )
            if self._basis.is_current():
                landed_df = self._unseen(landed_df)
        if landed_df is not None:
            self._decoded = self._source.decode(self._warehouse, landed_df)

    def _unseen(self, landed_df: DataFrame) -> DataFrame | None:
        new_downloads_df = self._downloads.join(
            self._seen.read(), self._downloads.columns, "left_anti"
        )
        new_downloads_df = materialize(
            new_downloads_df.select(self._download_id), "new_downloads"
        )
        (min_id,) = new_downloads_df.agg(F.min(self._download_id)).first()
        if min_id is None:
            return None
        # The lower bound lets the scan skip old files.
        return landed_df.filter(col(self._download_id) >= min_id).join(
            new_downloads_df, self._download_id, "left_semi"
        )

    def decode_and_count(self) -> int:
        self.decode()
        if self._decoded is None:
            return 0
        return self._source.extracted_rows(
            self._decoded, self._warehouse.settings
        ).count()

    def upsert(self) -> int:
        if self._decoded is not None:
            self._source.upsert(self._warehouse, self.load, self._decoded)
            if self._downloads is not None:
                self._seen.replace(self._downloads)
                self._basis.record()
        return self.load.rows_inserted + self.load.rows_replaced


def load_table(warehouse: Warehouse, name: str) -> LoadResult:
    """Load landed downloads into one raw table, incrementally if `only_new_downloads` is set."""
    loader = _Loader(warehouse, name, _SOURCES_WITHOUT_COUNTS[name])
    loader.decode()
    loader.upsert()
    return loader.load


def load_all(warehouse: Warehouse) -> list[LoadResult]:
    """Extract and load all sources concurrently. A failed source is reported and does not block the others."""

    def load_source(name: str) -> LoadResult:
        loader = _Loader(warehouse, name, SOURCES[name])
        step_name = SOURCES[name].name
        extract_step = run_step("extract", step_name, loader.decode_and_count)
        load_step = (
            StepResult("load", step_name)
            if extract_step.error
            else run_step("load", step_name, loader.upsert)
        )
        loader.load.steps = [extract_step, load_step]
        if (
            loader.load.error
            and not warehouse.has_input(name)
            and not warehouse.raw_table(name).exists()
        ):
            # Downstream transforms require every raw table to exist, even if it is empty.
            table = warehouse.raw_table(name)
            table.replace(table.read())
        return loader.load

    return run_concurrently(
        warehouse.spark, *(partial(load_source, name) for name in SOURCES)
    )
