"""Transformations for the long-format daily quote feed and the stored closing prices.

A venue may be downloaded many times, so downloads overlap. Every plan therefore aggregates the feed by day before
processing whole series, which reduces duplicates ahead of the shuffle. Streaming micro-batches are bounded in
size, so they are shuffled by series and month instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    to_date,
    when,
    year,
)

from oleometer.functions.columns import alias_expressions
from oleometer.functions.dates import month_start
from oleometer.functions.numbers import invert_rate
from oleometer.functions.signals import SIGNAL_PLACES, cycle_position, null_safe_flag
from oleometer.functions.units import cents_to_dollars
from oleometer.operators.correlation import correlate_members
from oleometer.operators.deduplicate import keep_latest
from oleometer.operators.outliers import clip_outliers
from oleometer.operators.reshape import pivot_latest, version_column
from oleometer.operators.selection import (
    filter_by_period,
    select_renamed,
    filter_by_codes,
)
from oleometer.operators.sequences import apply_to_ordered_groups, with_lag_and_lead
from oleometer.operators.timeseries import (
    insert_missing_months,
    series_window,
    forward_fill,
    resample_monthly,
    with_rolling_zscore,
)
from oleometer.schemas import (
    CURRENCY_COLUMNS,
    FUTURES_COLUMNS,
    QUOTE_DAY_KEYS,
    QUOTE_MONTH_KEYS,
    QUOTE_SERIES_KEYS,
    VENUE_DAY_KEYS,
)
from oleometer.settings import DEFAULT_SETTINGS, Settings

DELIVERY_KEYS = ["delivery_date", "ticker"]
# Approximate quartiles have a relative rank error of at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1000
# Each HyperLogLog sketch has 2 ** SKETCH_BITS registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def _drop_null_closes(quotes: DataFrame) -> DataFrame:
    return quotes.filter("close_price IS NOT NULL")


def current_closes(quotes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the most recently downloaded row with a non-null close per venue, ticker, day and `by`."""
    return keep_latest(_drop_null_closes(quotes), [*QUOTE_DAY_KEYS, *by], "fetch_id")


def partition_closes_by_month(quotes: DataFrame) -> DataFrame:
    """Return the current closes with a `month_date` column, partitioned by series and month.

    Consecutive days have similar values, so co-locating them greatly improves shuffle and file compression.
    """
    partitioned = quotes.withColumn(
        "month_date", month_start("quote_date")
    ).repartition(*QUOTE_MONTH_KEYS)
    return current_closes(partitioned, by=["month_date"])


def _pivot_tracked_tickers(
    quotes: DataFrame, index: list[str], settings: Settings
) -> DataFrame:
    """Pivot the configured tickers to columns, each with its source `fetch_id`, and convert cents to dollars."""
    tracked = filter_by_codes(
        _drop_null_closes(quotes), ticker=settings.tickers.values()
    )
    recent = filter_by_period(tracked, "quote_date", settings.start_date)
    pivoted = pivot_latest(
        recent, index, "ticker", "close_price", "fetch_id", settings.tickers
    )
    cent_columns = [
        column
        for column, ticker in settings.tickers.items()
        if ticker in settings.tickers_in_cents
    ]
    return pivoted.withColumns(
        {column: cents_to_dollars(column) for column in cent_columns}
    )


def pivot_daily_closes(
    quotes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot the configured tickers' non-null closes to one row per download, venue and day. Rates are not inverted."""
    index = ["fetch_id", *VENUE_DAY_KEYS]
    return _pivot_tracked_tickers(quotes, index, settings).select(
        *index, *settings.tickers
    )


def build_daily_batch(
    quotes: DataFrame, settings: Settings = DEFAULT_SETTINGS, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest download's full `pivot_daily_closes` row per venue, day and `by`, in a single aggregation."""
    pivoted = _pivot_tracked_tickers(quotes, [*VENUE_DAY_KEYS, *by], settings)
    latest = pivoted.withColumn(
        "fetch_id", array_max(array(*map(version_column, settings.tickers)))
    )
    close_exprs = {
        column: f"if({version_column(column)} = fetch_id, {column}, NULL)"
        for column in settings.tickers
    }
    return latest.select(
        *VENUE_DAY_KEYS, *by, *alias_expressions(**close_exprs), "fetch_id"
    )


def get_restated_crude(
    quotes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the most recently downloaded Brent crude close per venue and day, even if it is null (withdrawn)."""
    crude = filter_by_codes(quotes, ticker=[settings.tickers["brent_crude_usd"]])
    latest = keep_latest(
        filter_by_period(crude, "quote_date", settings.start_date),
        VENUE_DAY_KEYS,
        "fetch_id",
    )
    return select_renamed(
        latest, {"close_price": "brent_crude_usd"}, keep=VENUE_DAY_KEYS
    )


def forward_fill_closes(closes: DataFrame) -> DataFrame:
    """Forward-fill nulls in the stored closes and add the number of values filled per row."""
    measures = [*CURRENCY_COLUMNS, *FUTURES_COLUMNS]
    null_count = expr(" + ".join(f"int({measure} IS NULL)" for measure in measures))
    filled = forward_fill(
        closes.withColumn("filled_count", null_count),
        "quote_date",
        measures,
        by=["venue_id"],
    )
    return filled.withColumn("filled_count", col("filled_count") - null_count)


def resample_quotes_monthly(
    quotes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every series by month, empty months included: a currency's mean inverted rate, anything else's last close."""
    closes = filter_by_period(current_closes(quotes), "quote_date", settings.start_date)
    daily = closes.withColumns(
        {"inverted": invert_rate("close_price"), "day_count": lit(1)}
    )
    aggs = {"inverted": "mean", "close_price": "last", "day_count": "count"}
    monthly = insert_missing_months(
        resample_monthly(daily, "quote_date", aggs, QUOTE_SERIES_KEYS),
        "month_date",
        QUOTE_SERIES_KEYS,
    )

    is_currency = col("ticker").endswith(settings.currency_suffix)
    monthly_value = (
        when(is_currency, col("inverted"))
        .when(
            col("ticker").isin(list(settings.tickers_in_cents)),
            cents_to_dollars("close_price"),
        )
        .otherwise(col("close_price"))
    )
    return monthly.select(
        *QUOTE_SERIES_KEYS,
        "month_date",
        when(is_currency, "mean").otherwise("last").alias("rule_name"),
        expr("coalesce(day_count, 0) AS day_count"),
        monthly_value.alias("monthly_value"),
    )


def collect_closes_by_month(quotes: DataFrame) -> DataFrame:
    """Collect the current closes per series and month into a `days` map of date to (`fetch_id`, `close_price`)."""
    return _collect_daily_closes(partition_closes_by_month(quotes))


def _collect_daily_closes(closes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    days_sql = "map_from_entries(collect_list(struct(quote_date, struct(fetch_id, close_price))))"
    return closes.groupBy(*QUOTE_MONTH_KEYS, *by).agg(*alias_expressions(days=days_sql))


def merge_months(months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge a union of `compute_monthly_statistics` results into one row per series, month and `by`.

    Keeps the latest download for each day. Input already partitioned by month needs no additional shuffle.
    """
    exploded = months.select(
        *QUOTE_MONTH_KEYS, *by, explode("days").alias("quote_date", "close")
    )
    closes = current_closes(
        exploded.select(*QUOTE_MONTH_KEYS, *by, "quote_date", "close.*"),
        ["month_date", *by],
    )
    return compute_monthly_statistics(_collect_daily_closes(closes, by), by)


def compute_monthly_statistics(months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the count, mean, min, max and last close to `collect_closes_by_month` output, keeping the `by` columns."""
    # Sum in sorted order so that the floating-point mean is deterministic regardless of arrival order.
    sorted_closes = months.selectExpr(
        "*",
        "sort_array(map_values(days).close_price) AS closes",
        "array_max(map_keys(days)) AS last_date",
    )
    return sorted_closes.select(
        *QUOTE_MONTH_KEYS,
        *by,
        *alias_expressions(
            day_count="bigint(size(closes))",
            mean_close="aggregate(closes, 0d, (total, close) -> total + close) / size(closes)",
            low_close="array_min(closes)",
            high_close="array_max(closes)",
            last_date="last_date",
            last_close="days[last_date].close_price",
        ),
        "days",
    )


def compute_rolling_zscores(
    quotes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each current close with its rolling mean, standard deviation, z-score and cycle position."""
    closes = current_closes(quotes).select(*QUOTE_DAY_KEYS, "close_price")
    scored = with_rolling_zscore(
        closes,
        "quote_date",
        "close_price",
        settings.cycle_rows,
        by=QUOTE_SERIES_KEYS,
        places=SIGNAL_PLACES,
    )
    return scored.withColumn("cycle_position", cycle_position("zscore", settings))


def find_redundant_tickers(
    quotes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Correlate each venue's ticker pairs that have enough overlapping days, and flag the redundant pairs."""
    closes = current_closes(quotes).select(*QUOTE_DAY_KEYS, "close_price")
    pairs = correlate_members(
        closes,
        "venue_id",
        "ticker",
        "quote_date",
        "close_price",
        settings.minimum_observations,
    )
    return pairs.withColumn(
        "is_redundant",
        null_safe_flag(col("correlation") > settings.redundant_correlation),
    )


def find_bad_ticks(
    quotes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the current closes rejected by iterative sigma clipping within each series and calendar year."""
    closes = current_closes(quotes).selectExpr(
        *QUOTE_DAY_KEYS, "close_price", "year(quote_date) AS quote_year"
    )
    outliers = clip_outliers(
        closes,
        "close_price",
        settings.bad_tick_deviations,
        by=[*QUOTE_SERIES_KEYS, "quote_year"],
    )
    return outliers.drop("quote_year")


def find_stale_price_runs(
    quotes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find runs of at least `settings.frozen_days` consecutive identical current closes in each series."""
    window = series_window("quote_date", QUOTE_SERIES_KEYS)
    flagged = current_closes(quotes).select(
        *QUOTE_DAY_KEYS,
        "close_price",
        row_number().over(window).alias("day_no"),
        (~lag("close_price").over(window).eqNullSafe(col("close_price"))).alias(
            "starts"
        ),
        (~lead("close_price").over(window).eqNullSafe(col("close_price"))).alias(
            "ends"
        ),
    )
    # Keep only the first and last day of each multi-day run, so that `lead` on a run's start returns its end.
    run_boundaries = flagged.filter("starts != ends").select(
        *QUOTE_SERIES_KEYS,
        col("quote_date").alias("first_date"),
        lead("quote_date").over(window).alias("last_date"),
        (lead("day_no").over(window) - col("day_no") + 1).alias("day_count"),
        "close_price",
        "starts",
    )
    return run_boundaries.filter(
        f"starts AND day_count >= {settings.frozen_days:d}"
    ).drop("starts")


def build_revision_history(quotes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of revised closes, with each version's source download and validity interval."""
    closes = _drop_null_closes(quotes).select(
        *QUOTE_DAY_KEYS, "fetch_id", "close_price", "fetched_at"
    )
    return apply_to_ordered_groups(
        closes, QUOTE_DAY_KEYS, "fetch_id", _build_close_versions
    )


def _build_close_versions(closes: DataFrame, split_points: Sequence[int]) -> DataFrame:
    if split_points:
        # Deduplicate first to avoid skew: exact duplicates never start a version, and no split point separates them.
        closes = closes.distinct()
    lagged = with_lag_and_lead(
        closes,
        QUOTE_DAY_KEYS,
        "fetch_id",
        split_points,
        previous={"close_price": "close_before"},
    )
    changes = lagged.filter(
        "close_before IS NULL OR close_price != close_before"
    ).select(closes.columns)
    versions = with_lag_and_lead(
        changes,
        QUOTE_DAY_KEYS,
        "fetch_id",
        split_points,
        following={"fetched_at": "valid_to"},
    )
    return versions.filter("position > 1 OR valid_to IS NOT NULL").selectExpr(
        *QUOTE_DAY_KEYS,
        "int(position) AS version_no",
        "close_price",
        "fetch_id",
        "fetched_at AS valid_from",
        "valid_to",
    )


def compute_batch_health(
    quotes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute data quality metrics per delivery date, ticker and `batch_no`.

    Reports the quote date range and counts of rows, null closes, non-positive closes and backfilled rows.
    """
    deliveries = quotes.withColumn("delivery_date", to_date("fetched_at"))
    return deliveries.groupBy(*DELIVERY_KEYS, "batch_no").agg(
        *alias_expressions(
            row_count="count(*)",
            missing_count="count_if(close_price IS NULL)",
            nonpositive_count="count_if(close_price <= 0)",
            backfill_count=f"count_if(datediff(delivery_date, quote_date) > {settings.backfill_days:d})",
            first_quote_date="min(quote_date)",
            last_quote_date="max(quote_date)",
        )
    )


def aggregate_batch_health(batches: DataFrame) -> DataFrame:
    """Aggregate `compute_batch_health` results per delivery date and ticker, keeping the latest `batch_no`."""
    count_aggs = {
        column: f"sum({column})"
        for column in batches.columns
        if column.endswith("_count")
    }
    date_aggs = {
        "first_quote_date": "min(first_quote_date)",
        "last_quote_date": "max(last_quote_date)",
    }
    return batches.groupBy(DELIVERY_KEYS).agg(
        *alias_expressions(batch_no="max(batch_no)", **count_aggs, **date_aggs)
    )


def approximate_quartiles(quotes: DataFrame) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max of all delivered closes per ticker and year."""
    quartiles_sql = (
        f"percentile_approx(close_price, array(0.25, 0.5, 0.75), {QUARTILE_ACCURACY})"
    )
    return (
        _drop_null_closes(quotes)
        .groupBy("ticker", year("quote_date").alias("quote_year"))
        .agg(
            *alias_expressions(
                value_count="count(*)",
                min_close="min(close_price)",
                p25=f"{quartiles_sql}[0]",
                p50=f"{quartiles_sql}[1]",
                p75=f"{quartiles_sql}[2]",
                max_close="max(close_price)",
            )
        )
    )


def approximate_coverage(quotes: DataFrame) -> DataFrame:
    """Count delivered closes per ticker and year, and estimate distinct venues and venue-days with HyperLogLog."""
    return (
        _drop_null_closes(quotes)
        .groupBy("ticker", year("quote_date").alias("quote_year"))
        .agg(
            *alias_expressions(
                row_count="count(*)",
                venue_estimate=f"hll_sketch_estimate(hll_sketch_agg(venue_id, {SKETCH_BITS}))",
                venue_day_estimate=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(venue_id, quote_date), {SKETCH_BITS}))",
            )
        )
    )
