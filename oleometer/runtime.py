"""Spark session setup and runtime helpers: shared scratch storage, checkpointing and concurrent actions."""

import logging
import math
import sys
import tempfile
import threading
import uuid
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

log = logging.getLogger(__name__)

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Monthly rows compress so well that the default of 1 MB would leave most cores idle on a small table.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # One refresh generates several hundred classes, and the default of 100 would compile many of them twice.
    "spark.sql.codegen.cache.maxEntries": "4096",
    # Recording the Python call site of every column expression takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 16

SubmitFn = Callable[..., Future]

_checkpoint_dir_lock = threading.Lock()
_options_lock = threading.Lock()
# Per session: the original config values, followed by the overrides of each active `target_task_count` block.
_option_layers: dict[SparkSession, list[dict[str, Any]]] = {}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended options. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("oleometer").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all tasks can access the driver's local filesystem."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether tasks run as threads in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by `spark.checkpoint.dir`.

    Only a session on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not is_single_machine(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="oleometer-"))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}_{uuid.uuid4().hex[:16]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory, preserving its partitioning and ordering."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet in the shared directory and read it back, so that consumers do not recompute it."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates to `df` that are computed during the next action, without an extra scan."""
    observation = Observation()
    return (
        df.observe(
            observation, *(expr(f"{sql} AS `{name}`") for name, sql in metrics.items())
        ),
        observation,
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A scan with more partitions than cores is returned unchanged, so at most one wave of input tasks is shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df


@contextmanager
def target_task_count(
    spark: SparkSession, num_tasks: float, *, shuffles: bool = True
) -> Iterator[None]:
    """Split scans, and optionally shuffles, into about `num_tasks` tasks if that exceeds the default parallelism.

    Spark sizes tasks by compressed bytes, but aggregation and sort memory scales with row count, and one split of a
    highly compressed table holds tens of millions of rows. The overrides are session-wide, so they also affect concurrent
    actions; the original values are restored when the last block exits. Scans are never split below row group level.
    """
    if num_tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    scan_conf = {
        "spark.sql.files.minPartitionNum": math.ceil(num_tasks),
        "spark.sql.files.openCostInBytes": "1m",
    }
    shuffle_conf = {
        "spark.sql.shuffle.partitions": math.ceil(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    overrides = scan_conf | shuffle_conf if shuffles else scan_conf
    with _options_lock:
        layers = _option_layers.setdefault(
            spark,
            [{key: spark.conf.get(key, None) for key in scan_conf | shuffle_conf}],
        )
        layers.append(overrides)
        _set_options(spark, layers)
    try:
        yield
    finally:
        with _options_lock:
            del layers[layers.index(overrides, 1)]
            if len(layers) == 1:
                del _option_layers[spark]
            _set_options(spark, layers)


def _set_options(spark: SparkSession, layers: list[dict[str, Any]]) -> None:
    for key, value in ChainMap(*reversed(layers)).items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@contextmanager
def background_executor(
    spark: SparkSession, *, raising: bool = True
) -> Iterator[SubmitFn]:
    """Yield a `submit(action, *args)` function that runs Spark actions in background threads.

    On exit, wait for all actions to finish and raise the first failure. If `raising` is false, failures
    are only logged.
    """
    futures: list[Future] = []

    def submit(action: Callable, *args: Any) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
        return futures[-1]

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        yield submit
    for error in filter(None, (future.exception() for future in futures)):
        if raising:
            raise error
        log.error("an action in the background failed", exc_info=error)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with background_executor(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


def ship_package_to_executors() -> None:
    """Pickle this package's Python helpers by value, so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
