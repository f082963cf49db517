"""An event study of the blending mandates, comparing the year after each increase with the year before.

Confounders are controlled for first. Exports are normalized by production to remove the effect of harvest size.
They are market-year totals, so the last full year before an increase is compared with the first full year
after it. The palm oil price is residualized on soybean oil and gas oil, with coefficients fitted per market
within mandate periods so that the mandate changes themselves cannot leak into them.

Each mandate starts on the same date in all markets. Any concurrent shock common to all markets is therefore
attributed to the mandate, and the standard errors reflect only the variation across markets.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, asc_nulls_last, avg, col, inline, lit, struct

from oleometer.functions.columns import alias_expressions
from oleometer.functions.signals import active_mandate
from oleometer.operators.reshape import union_with_source_label
from oleometer.operators.statistics import fit_two_predictor_ols
from oleometer.settings import DEFAULT_SETTINGS, Settings

# The price window on each side of an increase, and the minimum months per side for a market to be included.
WINDOW_MONTHS = 12
MIN_MONTHS = 6

# The reason reported when an outcome has no estimate.
NO_ESTIMATE_REASONS = {
    "exports": "no market has a whole market year just before and just after this rise, free of other rises",
    "cpo_price": f"no market has {MIN_MONTHS} months of explained prices on both sides of this rise",
}
NO_PROJECTION_REASON = "no earlier rise has an estimate"


@dataclass(frozen=True)
class MandateIncrease:
    """A mandate with its predecessor, start date and blend increase in percentage points."""

    mandate: str
    previous: str
    start: date
    points: int


def estimate_mandate_effects(
    supply: DataFrame, months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """From annual `supply` and monthly prices with crude: one row per mandate and outcome, `exports` or `cpo_price`.

    `effect_pct` is the mean change over the markets, between `low_pct` and `high_pct` at 95% confidence.
    The rows with the `basis` "projected" scale the effects per point of blend up to the next mandate.
    Where nothing can be estimated, the figures are null and `reason` says why.
    """
    *past_transitions, ((_, last_blend), (_, next_blend)) = pairwise(
        settings.blends.items()
    )
    increases = [
        MandateIncrease(
            name, previous_name, settings.mandates[name], blend - previous_blend
        )
        for (previous_name, previous_blend), (name, blend) in past_transitions
    ]
    outcomes = {
        "exports": _compute_export_changes(supply, increases, settings),
        "cpo_price": _compute_price_changes(
            _compute_price_residuals(months, settings), increases
        ),
    }

    # The grouping set without `mandate` totals a market's increases, which are used to project the next one.
    group_keys = ["market_id", "outcome"]
    grouped = union_with_source_label(outcomes, "outcome").groupingSets(
        [[*group_keys, "mandate"], group_keys], *group_keys, "mandate"
    )
    change_per_point = grouped.agg(
        *alias_expressions(change="try_divide(sum(change), sum(points))")
    )
    estimates = (
        change_per_point.fillna({"mandate": settings.next_mandate})
        .groupBy("mandate", "outcome")
        .agg(
            *alias_expressions(
                markets="count(change)",
                mean="avg(change)",
                margin="1.96d * stddev_samp(change) / sqrt(count(change))",
            )
        )
    )

    mandate_rows = [
        (increase.mandate, "observed", increase.start, increase.points)
        for increase in increases
    ]
    mandate_rows.append(
        (settings.next_mandate, "projected", None, next_blend - last_blend)
    )
    spine_rows = [
        (
            mandate,
            outcome,
            basis,
            start,
            points,
            reason if start else NO_PROJECTION_REASON,
        )
        for mandate, basis, start, points in mandate_rows
        for outcome, reason in NO_ESTIMATE_REASONS.items()
    ]
    schema = "mandate string, outcome string, basis string, start_month date, blend_rise int, reason string"
    spine = supply.sparkSession.range(1, numPartitions=1).select(
        _inline_literal_rows(spine_rows, schema)
    )
    effects = spine.join(estimates, ["mandate", "outcome"], "left").select(
        *spine.columns[:-1],
        *alias_expressions(
            market_count="coalesce(markets, 0)",
            effect_pct="expm1(mean * blend_rise) * 100",
            low_pct="expm1(mean * blend_rise - margin * abs(blend_rise)) * 100",
            high_pct="expm1(mean * blend_rise + margin * abs(blend_rise)) * 100",
            pct_per_blend_point="expm1(mean) * 100",
            reason="if(mean IS NULL, reason, NULL)",
        ),
    )
    return effects.orderBy("outcome", asc_nulls_last("start_month"))


def _inline_literal_rows(rows: list[tuple], schema: str) -> Column:
    """Return a generator column that expands to the literal `rows` with the given `schema`."""
    return inline(
        array(*(struct(*map(lit, row)) for row in rows)).cast(
            f"array<struct<{schema}>>"
        )
    )


def _compute_export_changes(
    supply: DataFrame, increases: list[MandateIncrease], settings: Settings
) -> DataFrame:
    """Compute the change in log exports per tonne produced between two full market years, per market and increase."""

    def get_year_start(year: int) -> date:
        return date(year, settings.market_year_start_month, 1)

    def get_market_year(day: date) -> int:
        return day.year - (day < get_year_start(day.year))

    event_rows = []
    for increase in increases:
        pre_year, post_year = (
            get_market_year(increase.start) - 1,
            get_market_year(increase.start - timedelta(days=1)) + 1,
        )
        if not any(
            get_year_start(pre_year) < other.start < get_year_start(post_year + 1)
            for other in increases
            if other != increase
        ):
            event_rows.append((increase.mandate, increase.points, pre_year, post_year))
    event_years = supply.select(
        "*",
        _inline_literal_rows(
            event_rows, "mandate string, points int, before int, after int"
        ),
    )
    log_export_share = "ln(try_divide(exports_1000mt, production_1000mt))"
    return _compute_pre_post_changes(
        event_years, log_export_share, "market_year = before", "market_year = after", 1
    )


def _compute_price_changes(
    prices: DataFrame, increases: list[MandateIncrease]
) -> DataFrame:
    """Compute the change in mean log price between the pre- and post-event windows, per market and increase."""
    event_rows = [
        (increase.mandate, increase.points, increase.previous, increase.start)
        for increase in increases
    ]
    months = prices.select(
        "*",
        _inline_literal_rows(
            event_rows, "mandate string, points int, previous string, start date"
        ),
    )
    window_months = months.filter(
        f"months_between(month_date, start) BETWEEN {-WINDOW_MONTHS} AND {WINDOW_MONTHS - 1}"
    )
    return _compute_pre_post_changes(
        window_months, "log_price", "period = previous", "period = mandate", MIN_MONTHS
    )


def _compute_pre_post_changes(
    df: DataFrame,
    value_expr: str,
    pre_condition: str,
    post_condition: str,
    min_observations: int,
) -> DataFrame:
    pre_value, post_value = (
        f"if({condition}, {value_expr}, NULL)"
        for condition in (pre_condition, post_condition)
    )
    change_expr = f"if(least(count({pre_value}), count({post_value})) >= {min_observations}, avg({post_value}) - avg({pre_value}), NULL)"
    grouped = df.filter(f"{pre_condition} OR {post_condition}").groupBy(
        "market_id", "mandate", "points"
    )
    return grouped.agg(*alias_expressions(change=change_expr)).filter(
        "change IS NOT NULL"
    )


def _compute_price_residuals(months: DataFrame, settings: Settings) -> DataFrame:
    """Return each market-month's mandate `period` and log palm oil price net of soybean oil and crude effects."""
    log_prices = months.filter(
        "cpo_price > 0 AND soyoil_price > 0 AND brent_crude_usd > 0"
    ).select(
        "market_id",
        "month_date",
        active_mandate("month_date", settings).alias("period"),
        *alias_expressions(
            palm="ln(cpo_price)", soy="ln(soyoil_price)", crude="ln(brent_crude_usd)"
        ),
    )
    period_window = Window.partitionBy("market_id", "period")
    demeaned = log_prices.withColumns(
        {
            column: col(column) - avg(column).over(period_window)
            for column in ("palm", "soy", "crude")
        }
    )
    slopes = fit_two_predictor_ols(
        demeaned, "palm", {"soy": "soy_slope", "crude": "crude_slope"}, by=["market_id"]
    )
    return log_prices.join(slopes, "market_id").selectExpr(
        "market_id",
        "month_date",
        "period",
        "palm - soy_slope * soy - crude_slope * crude AS log_price",
    )
