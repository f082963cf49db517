"""Table access for a run: inputs in a read-only data directory, and outputs in a warehouse directory.

<warehouse>/extracted/   data extracted from landed files
<warehouse>/raw/         stored tables with all loads applied
<warehouse>/clean/       monthly tables, registered in the catalog alongside their staging views
<warehouse>/mart/        reporting tables, registered in the catalog
<warehouse>/live/        tables updated by streaming jobs
<warehouse>/streams/     streaming checkpoints
<warehouse>/built/       each step's last input state, used to skip steps whose inputs are unchanged
<warehouse>/exports/     CSV files
<warehouse>/reports/     rejected files, failed checks and run summaries
"""

import copy
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from oleometer import schemas
from oleometer.functions.columns import alias_expressions, quote_identifier
from oleometer.operators.deduplicate import keep_latest
from oleometer.plans.supply import with_biodiesel_share
from oleometer.runtime import get_shared_dir
from oleometer.settings import DEFAULT_SETTINGS, Settings
from oleometer.sinks import catalog
from oleometer.sinks.exports import export_csv
from oleometer.sinks.table import Table
from oleometer.sinks.versions import FileSystem
from oleometer.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawTableSpec:
    """A raw table's keys (series, then time), version column (the download id), and SQL year expression."""

    keys: Sequence[str]
    version: str
    year: str

    def resolve(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row from the latest download."""
        return keep_latest(df, self.keys, self.version)


RAW_TABLES = {
    "raw_prices": RawTableSpec(
        schemas.MARKET_MONTH_KEYS, "file_id", "year(month_date)"
    ),
    "raw_closes": RawTableSpec(schemas.VENUE_DAY_KEYS, "fetch_id", "year(quote_date)"),
    "raw_supply": RawTableSpec(schemas.MARKET_YEAR_KEYS, "file_id", "market_year"),
    "raw_index": RawTableSpec(schemas.MARKET_MONTH_KEYS, "file_id", "year(month_date)"),
}


@dataclass(frozen=True)
class Report:
    """A report's stored findings, with their `row_count` and any additional metrics."""

    findings: DataFrame
    metrics: Mapping[str, Any]


class Warehouse:
    """Locates the inputs and outputs of a run. Directories and catalog databases are created on first use."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self._throwaway_name = (
            None if settings.warehouse_dir else f"warehouse_{uuid.uuid4().hex[:16]}"
        )
        # A temporary warehouse is empty until first use, so read-only jobs do not need a shared directory.
        self._may_hold_loads = settings.warehouse_dir is not None
        self._reports = "reports"

    @cached_property
    def root(self) -> str:
        """The configured warehouse directory, or a temporary one under the shared directory."""
        root = (
            self.settings.warehouse_dir
            or f"{get_shared_dir(self.spark)}/{self._throwaway_name}"
        )
        self._may_hold_loads = True
        return FileSystem(self.spark, root).absolute(root)

    def read(self, name: str) -> DataFrame:
        """Read an input table. Raw tables include any loads applied in this warehouse."""
        if loaded_table := self._loaded(name):
            return loaded_table.read().select(*schemas.TABLE_SCHEMAS[name])
        return read_table(self.spark, self.data_dir, name)

    def revision(self, name: str) -> str | None:
        """Return an id that changes whenever `read` may return different rows. Input files are listed, not opened."""
        if loaded_table := self._loaded(name):
            return loaded_table.revision()
        if not self.has_input(name):
            return None
        files = self.spark.read.load(
            table_path(self.data_dir, name), "binaryFile", recursiveFileLookup=True
        )
        return str(
            files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def _loaded(self, name: str) -> Table | None:
        if name not in RAW_TABLES or not self._may_hold_loads:
            return None
        table = self.table("raw", name, resolve=RAW_TABLES[name].resolve)
        return table if table.exists() else None

    def read_all(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def has_input(self, name: str) -> bool:
        """Return whether the table exists in the data directory."""
        path = table_path(self.data_dir, name)
        return FileSystem(self.spark, path).exists(path)

    def table(
        self,
        layer: str,
        name: str,
        keys: Sequence[str] = (),
        *,
        year: str | None = None,
        initial: DataFrame | None = None,
        resolve: Callable[..., DataFrame] | None = None,
        in_key_ranges: bool = False,
        packed_rows: int = 1,
    ) -> Table:
        """Return a table in `layer`. Given a `year` SQL expression, large tables are partitioned by year and first key.

        Downloads contain either recent periods for many series or the full history of a few, so both touch only a
        small subset of partitions. `packed_rows` is the maximum number of rows `resolve` unpacks from a stored row.
        """
        num_buckets = self.settings.series_buckets
        return Table(
            self.spark,
            f"{self.root}/{layer}/{name}",
            keys,
            initial=initial,
            resolve=resolve,
            partition_by=year
            and f"{year} * {num_buckets}L + pmod(xxhash64({quote_identifier(keys[0])}), {num_buckets})",
            partition_from_rows=self.settings.partition_from_rows,
            task_rows=max(self.settings.task_rows // packed_rows, 1),
            in_key_ranges=in_key_ranges,
        )

    def raw_table(self, name: str) -> Table:
        """Return a writable raw table, seeded from the data directory if the input exists and empty otherwise."""
        spec = RAW_TABLES[name]
        if self.has_input(name):
            seed_df = read_table(self.spark, self.data_dir, name)
        else:
            null_exprs = {
                column: f"cast(NULL AS {dtype})"
                for column, dtype in schemas.TABLE_SCHEMAS[name].items()
            }
            seed_df = self.spark.range(0).select(*alias_expressions(**null_exprs))
        if name == "raw_supply":
            seed_df = with_biodiesel_share(seed_df)
        initial = seed_df.selectExpr("*", f"bigint(NULL) AS {spec.version}")
        return self.table(
            "raw",
            name,
            spec.keys,
            year=spec.year,
            initial=initial,
            resolve=spec.resolve,
        )

    def catalog_name(self, layer: str, name: str) -> str:
        """Return the qualified SQL name of a published table or view."""
        return f"{quote_identifier(self._database(layer))}.{quote_identifier(name)}"

    def _database(self, layer: str) -> str:
        # A temporary warehouse uses its own databases so that it cannot overwrite published tables.
        return self.settings.catalog_prefix + (
            f"{self._throwaway_name}_{layer}" if self._throwaway_name else layer
        )

    def publish(self, layer: str, name: str) -> DataFrame:
        """Register the current version of a stored table in the catalog, and read it back by its catalog name."""
        catalog.create_database(
            self.spark, self._database(layer), f"{self.root}/{layer}"
        )
        catalog.publish_table(self.table(layer, name), self.catalog_name(layer, name))
        return self.spark.table(self.catalog_name(layer, name))

    def export(self, name: str, df: DataFrame) -> str:
        """Overwrite a CSV export and return its output directory."""
        output_dir = f"{self.root}/exports/{name}"
        export_csv(df, output_dir)
        log.info("exported %s to %s", name, output_dir)
        return output_dir

    def report(
        self,
        name: str,
        findings: DataFrame,
        message: str,
        metrics: Mapping[str, str] | None = None,
    ) -> Report:
        """Write all findings to a table with no row limit. If there are any, warn with the count and an example."""
        table = self.table(self._reports, name)
        example_expr = f"to_json(first(struct({', '.join(map(quote_identifier, findings.columns))})))"
        stats = table.replace(findings, {"example": example_expr, **(metrics or {})})
        if stats["row_count"]:
            counts = ", ".join(
                [
                    str(stats["row_count"]),
                    *(f"{metric} {stats[metric]}" for metric in metrics or {}),
                ]
            )
            log.warning(
                "%s: %s, such as %s; all are in %s",
                message,
                counts,
                stats["example"],
                table.path,
            )
        return Report(table.read(), stats)

    def summarize(self, name: str, summary: DataFrame) -> list[dict[str, Any]]:
        """Write and log a fixed-size report, such as one row per table, and return its rows."""
        json_expr = f"to_json(collect_list(struct({', '.join(map(quote_identifier, summary.columns))})))"
        rows = json.loads(
            self.table(self._reports, name).replace(summary, {"lines": json_expr})[
                "lines"
            ]
        )
        for row in rows:
            log.log(
                logging.INFO if row.get("passed", True) else logging.WARNING,
                "%s: %s",
                name,
                row,
            )
        return rows

    def read_report(self, name: str) -> DataFrame:
        """Read the latest findings or summary stored under `name`."""
        return self.table(self._reports, name).read()

    def reporting_under(self, subfolder: str) -> "Warehouse":
        """Return a copy of this warehouse that writes reports to `subfolder`, to avoid overwriting other reports."""
        scoped_warehouse = copy.copy(self)
        scoped_warehouse._reports = f"{self._reports}/{subfolder}"
        return scoped_warehouse


def read_inputs(
    spark: SparkSession, data_dir: str, settings: Settings, *names: str
) -> list[DataFrame]:
    """Read the input tables for a read-only job."""
    return Warehouse(spark, data_dir, settings).read_all(*names)
