"""Signal transition counts, signal backtests and subsidy cost estimates for the blending mandate."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, year

from oleometer.functions import signals
from oleometer.functions.columns import alias_expressions
from oleometer.functions.numbers import percent_of
from oleometer.functions.text import map_codes
from oleometer.operators.reshape import unpivot_columns
from oleometer.operators.statistics import summarize_columns
from oleometer.operators.timeseries import with_previous_month
from oleometer.plans.analysis import LABEL_COLUMNS
from oleometer.settings import DEFAULT_SETTINGS, Settings

ALL_LABEL_COLUMNS = [*LABEL_COLUMNS, "overall_signal"]


def _with_overall_signal(months: DataFrame) -> DataFrame:
    return months.withColumn(
        "overall_signal", signals.overall_signal("pogo_zone", "substitution_risk")
    )


def count_label_transitions(months: DataFrame) -> DataFrame:
    """Count label transitions between consecutive calendar months, across all markets."""
    previous_columns = {label: f"{label}_before" for label in ALL_LABEL_COLUMNS}
    lagged = with_previous_month(
        _with_overall_signal(months), "month_date", previous_columns, by=["market_id"]
    )
    unpivot_spec = {
        label: {"from_label": previous, "to_label": label}
        for label, previous in previous_columns.items()
    }
    transitions = unpivot_columns(lagged, [], "column_name", unpivot_spec).filter(
        "from_label IS NOT NULL"
    )
    counts = transitions.groupBy(transitions.columns).agg(
        *alias_expressions(month_count="count(*)")
    )
    from_label_total = F.sum("month_count").over(
        Window.partitionBy("column_name", "from_label")
    )
    return counts.withColumn("share_pct", percent_of("month_count", from_label_total))


def backtest(months: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Summarize forward palm oil price returns per label and horizon, across all markets."""
    priced = _with_overall_signal(months).filter("cpo_price > 0")
    month_window = Window.partitionBy("market_id").orderBy(
        expr("year(month_date) * 12 + month(month_date)")
    )
    returns = {
        str(horizon): percent_of(
            first("cpo_price").over(month_window.rangeBetween(horizon, horizon)),
            "cpo_price",
        )
        - 100
        for horizon in settings.backtest_months
    }
    # Label combinations have low cardinality, so pre-aggregating by combination leaves few rows to unpivot.
    aggs = {"months": "count({x})", "total": "sum({x})", "rises": "count_if({x} > 0)"}
    totals = summarize_columns(
        priced.withColumns(returns),
        list(returns),
        aggs,
        by=ALL_LABEL_COLUMNS,
        label="horizon",
    )
    unpivoted = totals.filter("months > 0").unpivot(
        ["horizon", *aggs], ALL_LABEL_COLUMNS, "column_name", "label_text"
    )
    horizon = expr("int(horizon) AS horizon_months")
    return unpivoted.groupBy("column_name", "label_text", horizon).agg(
        *alias_expressions(
            month_count="sum(months)",
            mean_change_pct="sum(total) / sum(months)",
            rising_pct="sum(rises) / sum(months) * 100",
        )
    )


def estimate_subsidy_cost(
    months: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the subsidy cost per market and calendar year under the active and next mandates.

    The monthly blended volume is 1/12 of the market year's industrial consumption. The subsidy covers the spread
    over gas oil, only when it is positive. The next mandate scales the volume by blend rate, at constant prices.
    """
    blend_rates = settings.blends
    blend_rate = map_codes(signals.active_mandate("month_date", settings), blend_rates)
    valid_months = months.filter(
        "pogo_spread IS NOT NULL AND industrial_consumption_1000mt IS NOT NULL"
    )
    blended = valid_months.withColumns(
        {
            "tonnes": expr("industrial_consumption_1000mt * 1000 / 12"),
            "blend": blend_rate,
        }
    )
    subsidy_sql = "tonnes * greatest(pogo_spread, 0)"
    return blended.groupBy("market_id", year("month_date").alias("calendar_year")).agg(
        *alias_expressions(
            month_count="count(*)",
            blended_tonnes="sum(tonnes)",
            subsidy_usd=f"sum({subsidy_sql})",
            next_mandate_subsidy_usd=f"sum(try_divide({subsidy_sql} * {blend_rates[settings.next_mandate]}, blend))",
        )
    )
