"""Simple exponential smoothing with a weight fitted per series."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from oleometer.functions.columns import quote_identifier
from oleometer.operators.statistics import summarize_columns
from oleometer.runtime import ship_package_to_executors

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 11))


def fit_exponential_smoothing(
    df: DataFrame,
    time_col: str,
    columns: Sequence[str],
    min_observations: int,
    by: Sequence[str] = (),
    weights: Sequence[float] = SMOOTHING_WEIGHTS,
) -> DataFrame:
    """Return the best `weight`, final `level` and `rmse` per series and column with at least `min_observations` values.

    The level starts at the first value and is updated by the weight times each forecast error. The best weight
    minimizes squared error; ties go to the first. Nulls are skipped, and `last_time` is the last observation's time.
    """
    observation_sql = (
        f"named_struct('time', {quote_identifier(time_col)}, 'value', {{x}})"
    )
    aggregates = {
        "history": f"sort_array(collect_list(if({{x}} IS NULL, NULL, {observation_sql}))).value",
        "last_time": f"max(if({{x}} IS NULL, NULL, {quote_identifier(time_col)}))",
    }
    series_df = summarize_columns(df, columns, aggregates, by).filter(
        f"size(history) >= {max(min_observations, 2):d}"
    )

    @arrow_udf("weight double, level double, rmse double")
    def fit(histories: pa.Array) -> pa.Array:
        return _fit_weights(histories, np.array(weights))

    ship_package_to_executors()
    return series_df.withColumn("fit", fit("history")).select(
        *by, "column_name", "last_time", "fit.*"
    )


def _fit_weights(histories: pa.ListArray, weights: np.ndarray) -> pa.StructArray:
    """Grid-search the smoothing weights for a batch, vectorizing each time step over all series and weights."""
    values = histories.values.to_numpy()
    offsets = histories.offsets.to_numpy()
    starts, lengths = offsets[:-1], np.diff(offsets)
    levels = np.repeat(values[starts, None], len(weights), axis=1)
    squared_errors = np.zeros_like(levels)
    for step in range(1, lengths.max(initial=0)):
        active_idx = np.flatnonzero(lengths > step)
        errors = values[starts[active_idx] + step, None] - levels[active_idx]
        squared_errors[active_idx] += errors * errors
        levels[active_idx] += weights * errors
    best_idx = np.arange(len(starts)), squared_errors.argmin(axis=1)
    result_arrays = [
        weights[best_idx[1]],
        levels[best_idx],
        np.sqrt(squared_errors[best_idx] / (lengths - 1)),
    ]
    return pa.StructArray.from_arrays(result_arrays, ["weight", "level", "rmse"])
