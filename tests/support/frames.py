"""Helpers for creating test DataFrames, overriding session options, and inspecting query plans and task counts."""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not start Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_options = {name: spark.conf.get(name) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_options.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().split("== Initial Plan ==")[0]


def get_task_counts(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run an action and return the number of completed tasks per stage, in descending order."""
    sc = spark.sparkContext
    stage_id_rdd = sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId())
    start_stage_id = stage_id_rdd.first()
    action()
    stages = map(
        sc.statusTracker().getStageInfo, range(start_stage_id + 1, stage_id_rdd.first())
    )
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sorted((stage.numCompletedTasks for stage in stages if stage), reverse=True)
