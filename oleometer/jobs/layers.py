"""Jobs that build the clean and reporting layers, either one table at a time or as a pipeline run.

Use `refresh.run.run_status` to read the status attached to a run's result.
"""

from pyspark.sql import DataFrame, SparkSession

from oleometer.refresh.publish import publish_mart, publish_staging
from oleometer.refresh.run import RunMode, refresh
from oleometer.refresh.transform import build_table
from oleometer.runtime import background_executor
from oleometer.settings import DEFAULT_SETTINGS, Settings
from oleometer.warehouse import Warehouse


def commodity_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the clean price table: each market's oil prices joined to its venue's month-end crude and soybean closes."""
    return build_table(Warehouse(spark, data_dir, settings), "commodity_prices")


def currency_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the clean currency table: monthly rates in local units per USD, plus indices for both producer currencies."""
    return build_table(Warehouse(spark, data_dir, settings), "currency_rates")


def monthly_supply(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the clean supply table: market-year values forward-filled across each market's months with prices."""
    return build_table(Warehouse(spark, data_dir, settings), "monthly_supply")


def all_spreads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the master table: all sources joined by month, with the biodiesel, cycle and substitution signals."""
    warehouse = Warehouse(spark, data_dir, settings)
    with background_executor(spark) as submit:
        submit(build_table, warehouse, "oil_index")
        return build_table(warehouse, "all_spreads")


def stg_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the clean price table and publish its staging view with fixed-precision decimal types."""
    warehouse = Warehouse(spark, data_dir, settings)
    build_table(warehouse, "commodity_prices")
    return publish_staging(warehouse, "stg_prices")


def stg_currency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the clean currency table and publish its staging view with fixed-precision decimal types."""
    warehouse = Warehouse(spark, data_dir, settings)
    build_table(warehouse, "currency_rates")
    return publish_staging(warehouse, "stg_currency")


def stg_supply(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the clean supply table and publish its staging view with fixed-precision decimal types."""
    warehouse = Warehouse(spark, data_dir, settings)
    build_table(warehouse, "monthly_supply")
    return publish_staging(warehouse, "stg_supply")


def mart_policy_tracker(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the mart tracking palm oil biodiesel use versus exports, with the blending mandate and its cost."""
    return publish_mart(Warehouse(spark, data_dir, settings), "mart_policy_tracker")


def mart_demand_signal(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the mart covering the biodiesel incentive, the price cycle and producer currencies."""
    return publish_mart(Warehouse(spark, data_dir, settings), "mart_demand_signal")


def mart_substitution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the mart of palm oil price spreads against soybean, sunflower and rapeseed oil."""
    return publish_mart(Warehouse(spark, data_dir, settings), "mart_substitution")


def mart_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the summary mart: every signal per market and month, plus the overall signal."""
    return publish_mart(Warehouse(spark, data_dir, settings), "mart_summary")


def publish_marts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the clean layer, publish all staging views and marts, and summarize each as read from the catalog."""
    warehouse = Warehouse(spark, data_dir, settings)
    run = refresh(warehouse, RunMode.TRANSFORM_ONLY, tests=False)
    return run.hand_over(lambda: warehouse.read_report("publish_summary"))


def run_extract_only(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load all four sources into the raw layer, skipping transformation, and summarize the changes per table."""
    warehouse = Warehouse(spark, data_dir, settings)
    return refresh(warehouse, RunMode.EXTRACT_ONLY).hand_over(
        lambda: warehouse.read_report("load_summary").drop("error")
    )


def run_transform_only(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rebuild the clean layer from the raw layer, skipping extraction, and summarize each table written."""
    warehouse = Warehouse(spark, data_dir, settings)
    run = refresh(warehouse, RunMode.TRANSFORM_ONLY, marts=False)
    return run.hand_over(lambda: warehouse.read_report("transform_summary"))


def run_full_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the full monthly pipeline, from landed files to tested marts, and return the published summary mart."""
    warehouse = Warehouse(spark, data_dir, settings)
    return refresh(warehouse).hand_over(
        lambda: spark.table(warehouse.catalog_name("mart", "mart_summary"))
    )
