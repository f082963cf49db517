"""Outlier detection by iterative sigma clipping."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, stddev_samp
from pyspark.sql.types import StructType

from oleometer.runtime import ship_package_to_executors


def clip_outliers(
    df: DataFrame, value_col: str, z_threshold: float, by: Sequence[str]
) -> DataFrame:
    """Return each group's outliers, with the iteration that removed them (`round_no`) and their `zscore` at that point.

    Each iteration removes values more than `z_threshold` sample standard deviations from the mean of the remaining
    values, until none are removed, so a large outlier cannot mask a smaller one. Group size must be bounded, e.g. a
    year of daily rows. Most groups have no outliers and are filtered out in the JVM before reaching Python.
    """
    window = Window.partitionBy(*by)
    mean = avg(value_col).over(window)
    max_deviation = greatest(
        F.max(value_col).over(window) - mean, mean - F.min(value_col).over(window)
    )
    # Relax the prefilter slightly so that borderline cases are decided only by `_sigma_clip`.
    is_candidate = max_deviation > stddev_samp(value_col).over(window) * (
        z_threshold * (1 - 1e-6)
    )
    candidates = (
        df.withColumn("_suspect", is_candidate).filter("_suspect").drop("_suspect")
    )

    def clip_group(table: pa.Table) -> pa.Table:
        round_nos, zscores = _sigma_clip(table[value_col].to_numpy(), z_threshold)
        return (
            table.append_column("round_no", [round_nos])
            .append_column("zscore", [zscores])
            .filter(round_nos > 0)
        )

    ship_package_to_executors()
    schema = (
        StructType(list(df.schema)).add("round_no", "integer").add("zscore", "double")
    )
    return candidates.groupBy(*by).applyInArrow(clip_group, schema)


def _sigma_clip(
    values: np.ndarray, z_threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the iteration that removed each value (0 if retained) and its last computed z-score."""
    round_nos = np.zeros(len(values), dtype=np.int32)
    zscores = np.zeros(len(values))
    for round_no in count(1):
        remaining_indices = np.flatnonzero(round_nos == 0)
        remaining = values[remaining_indices]
        if len(remaining_indices) < 2 or remaining.min() == remaining.max():
            break
        zscores[remaining_indices] = (remaining - remaining.mean()) / remaining.std(
            ddof=1
        )
        outlier_indices = remaining_indices[
            np.abs(zscores[remaining_indices]) > z_threshold
        ]
        if not len(outlier_indices):
            break
        round_nos[outlier_indices] = round_no
    return round_nos, zscores
