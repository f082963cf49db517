"""Reader for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from oleometer import schemas
from oleometer.operators.selection import nullify_non_finite


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, replacing NaN and infinite values with null."""
    return nullify_non_finite(
        spark.read.schema(schemas.get_ddl(name)).parquet(table_path(data_dir, name))
    )
