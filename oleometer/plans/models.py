"""Models of the monthly prices: fits per market, and models over all markets together."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    asinh,
    col,
    element_at,
    exp,
    lead,
    lit,
    when,
)

from oleometer.functions.columns import alias_expressions
from oleometer.operators.clustering import fit_centroids, nearest_centroid
from oleometer.operators.smoothing import fit_exponential_smoothing
from oleometer.operators.statistics import fit_two_predictor_ols
from oleometer.operators.timeseries import series_window, with_previous_month
from oleometer.plans.clean import SUBSTITUTION_SPREADS, with_substitution
from oleometer.runtime import materialize
from oleometer.schemas import MARKET_MONTH_KEYS, OIL_PRICE_COLUMNS
from oleometer.settings import DEFAULT_SETTINGS, Settings

# A regime's centroid has converged once it is within this distance, in USD per tonne, of its cluster mean.
REGIME_TOLERANCE = 0.25
# The risk model compresses distances from the risk threshold beyond roughly this many USD per tonne.
RISK_SCALE = 50


def fit_price_regression(
    prices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Regress the palm oil price on gas oil and soybean oil per market, using `analysis.build_gas_oil_prices` output."""
    fits = fit_two_predictor_ols(
        prices,
        "cpo_price",
        {"gasoil": "gasoil_slope", "soyoil_price": "soyoil_slope"},
        by=["market_id"],
    )
    return fits.filter(
        f"row_count >= {settings.minimum_observations:d}"
    ).withColumnRenamed("row_count", "month_count")


def _compute_soy_spreads(prices: DataFrame) -> DataFrame:
    spreads = with_substitution(prices).selectExpr(
        *MARKET_MONTH_KEYS, "cpo_vs_soy_spread AS spread"
    )
    return spreads.filter("spread IS NOT NULL")


def fit_mean_reversion(
    prices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit an AR(1) model to each market's monthly soy spread, and derive its long-run mean and half-life."""
    lagged = with_previous_month(
        _compute_soy_spreads(prices),
        "month_date",
        {"spread": "earlier"},
        by=["market_id"],
    )
    fits = (
        lagged.filter("earlier IS NOT NULL")
        .groupBy("market_id")
        .agg(
            *alias_expressions(
                pair_count="count(*)",
                persistence="if(min(earlier) < max(earlier), regr_slope(spread, earlier), NULL)",
                intercept="if(min(earlier) < max(earlier), regr_intercept(spread, earlier), NULL)",
            )
        )
    )
    is_mean_reverting = "persistence > 0 AND persistence < 1"
    return fits.filter(f"pair_count >= {settings.minimum_observations:d}").selectExpr(
        "*",
        f"if({is_mean_reverting}, intercept / (1 - persistence), NULL) AS normal_spread",
        f"if({is_mean_reverting}, ln(0.5) / ln(persistence), NULL) AS half_life_months",
    )


def forecast_prices(
    prices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast next month's price per market and oil, using exponential smoothing with the best in-sample weight."""
    return fit_exponential_smoothing(
        prices,
        "month_date",
        OIL_PRICE_COLUMNS,
        settings.minimum_observations,
        by=["market_id"],
    ).selectExpr(
        "market_id",
        "column_name",
        "add_months(last_time, 1) AS forecast_month",
        "weight AS smoothing_weight",
        "level AS forecast_price",
        "rmse",
    )


def cluster_regimes(
    prices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each month with all four prices to a regime, using k-means on its three substitution spreads."""
    spread_columns = list(SUBSTITUTION_SPREADS)
    features = with_substitution(prices.dropna(subset=OIL_PRICE_COLUMNS)).select(
        *MARKET_MONTH_KEYS, *spread_columns
    )
    centroids = fit_centroids(
        features, spread_columns, settings.regime_count, REGIME_TOLERANCE
    )
    centroid = element_at(
        lit([list(centroid) for centroid in centroids]).cast("array<array<double>>"),
        col("regime_no"),
    )
    centroid_columns = ["centre_soy", "centre_sunflower", "centre_rapeseed"]
    clustered = features.withColumn(
        "regime_no", nearest_centroid(spread_columns, centroids)
    )
    return clustered.withColumns(
        {column: centroid[axis] for axis, column in enumerate(centroid_columns)}
    )


def build_risk_examples(
    prices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build examples from consecutive months' soy spreads: the `margin` to the risk threshold and a `next_high` label.

    The margin is compressed with `asinh`, so that an outlier from a data entry error cannot dominate the fit.
    """
    market_window = series_window("month_date", ["market_id"])
    has_next_month = lead("month_date").over(market_window) == add_months(
        "month_date", 1
    )
    examples = _compute_soy_spreads(prices).select(
        *MARKET_MONTH_KEYS,
        when(
            has_next_month,
            lead("spread").over(market_window) > settings.high_risk_spread,
        ).alias("next_high"),
        asinh((col("spread") - settings.high_risk_spread) / RISK_SCALE).alias("margin"),
    )
    return examples.filter("next_high IS NOT NULL")


def _build_histogram(examples: DataFrame, value_expr: str) -> DataFrame:
    """Aggregate examples into one weighted row per label and distinct value of the SQL expression `value_expr`."""
    return examples.groupBy(
        *alias_expressions(value=value_expr, label="double(next_high)")
    ).agg(*alias_expressions(weight="double(count(*))"))


def fit_risk_model(training: DataFrame) -> Column:
    """Fit a logistic regression on `build_risk_examples` output and return its probability as an expression of `margin`.

    The optimizer iterates over margin bins of width 0.001, so the examples are scanned only once. If the training
    data is empty or has a single class, the prediction is the Laplace-smoothed positive rate.
    """
    bins = materialize(
        _build_histogram(training, "rint(margin * 1000) / 1000"), "histogram"
    )
    positive_count, total_count = bins.selectExpr(
        "coalesce(sum(weight * label), 0)", "coalesce(sum(weight), 0)"
    ).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    # Light regularization keeps the coefficient finite when the training data is perfectly separable.
    estimator = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-5)
    model = estimator.fit(bins.withColumn("features", array_to_vector(array("value"))))
    return 1 / (
        1 + exp(-(col("margin") * float(model.coefficients[0]) + model.intercept))
    )


def evaluate_risk_model(predictions: DataFrame) -> DataFrame:
    """Evaluate `probability` against `next_high`, returning one row with ROC AUC and mean squared error."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="value", weightCol="weight", numBins=0
    )
    auc = evaluator.evaluate(_build_histogram(predictions, "probability"))
    return predictions.agg(
        *alias_expressions(
            example_count="count(*)",
            high_share="avg(int(next_high))",
            mean_squared_error="avg(pow(probability - int(next_high), 2))",
            area_under_roc=f"if(min(next_high) < max(next_high), double('{auc}'), NULL)",
        )
    )
