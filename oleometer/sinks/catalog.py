"""Publish tables and views to the Spark catalog so that SQL clients and dashboards can query them by name."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from oleometer.functions.columns import quote_identifier, string_literal
from oleometer.sinks.table import Table


def create_database(spark: SparkSession, database: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {string_literal(location)}"
    )


def publish_table(table: Table, name: str) -> None:
    """Point the external catalog table `name` at the current version of an unpartitioned table.

    Only the table location changes, so readers see either the old version or the new one, never a mix.
    """
    spark, (location,), schema = table.spark, table.data_folders(), table.read().schema
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table; choose another catalog prefix"
            )
        if spark.table(name).schema == schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {string_literal(location)}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def publish_view(
    spark: SparkSession, name: str, source_table: str, expressions: Sequence[str]
) -> None:
    """Create or replace the view `name`, selecting SQL `expressions` from the catalog table `source_table`."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(expressions)} FROM {source_table}"
    )
