"""Tests for models using synthetic data with known ground truth."""

from datetime import date
from itertools import product

import numpy as np
import pytest

from oleometer.jobs import signals
from oleometer.plans.models import evaluate_risk_model
from oleometer.settings import Settings
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.files import month, read_rows, write_tables
from tests.support.frames import create_df


@pytest.mark.parametrize("rise", [45, 48, 49], ids=["October", "January", "February"])
def test_recovers_mandate_effects_controlling_for_production_and_other_prices(
    spark, tmp_path, rise
):
    rng = np.random.default_rng(1)
    prices, closes, supply = [], [], []
    for market in range(20):
        for offset in range(9, 80):
            # Soybean oil and crude also rise with the mandate, which would confound a naive before/after comparison.
            soy, crude = np.exp(rng.normal([6.7, 4.2], 0.1) + 0.3 * (offset >= rise))
            palm = (
                soy**0.7
                * crude**0.2
                * (1.08 if offset >= rise else 1)
                * np.exp(rng.normal(0, 0.005))
            )
            prices.append((market, month(offset), palm, soy))
            closes.append((market, month(offset), None, None, None, None, crude))
        for year in range(2015, 2022):
            production = rng.uniform(500, 900)
            exposure = np.mean([(year - 2015) * 12 + 9 + i >= rise for i in range(12)])
            supply.append(
                (market, year, production, 1.0, production * 0.6 * (1 - 0.1 * exposure))
            )
    markets = [(market, None, market) for market in range(20)]
    folder = write_tables(
        tmp_path,
        markets=markets,
        raw_prices=prices,
        raw_closes=closes,
        raw_supply=supply,
    )

    settings = Settings(mandates={"B25": month(rise)}, next_mandate="B45")
    estimates_df = signals.mandate_effect_estimate(spark, folder, settings)
    effects = {(row.mandate, row.outcome): row for row in estimates_df.collect()}
    price = effects["B25", "cpo_price"]
    exports = effects["B25", "exports"]
    projected = effects["B45", "exports"]
    assert (price.market_count, price.blend_rise, price.effect_pct) == (
        20,
        10,
        pytest.approx(8, abs=0.3),
    )
    assert price.low_pct < price.effect_pct < price.high_pct
    assert exports.effect_pct == pytest.approx(-10)
    assert (projected.basis, projected.blend_rise, projected.effect_pct) == (
        "projected",
        20,
        pytest.approx(-19),
    )


@pytest.mark.parametrize("write", [write_tables, write_edge_case_tables])
def test_every_mandate_outcome_has_estimate_or_reason(spark, tmp_path, write):
    write(tmp_path)
    estimates_df = signals.mandate_effect_estimate(spark, str(tmp_path))
    effects = collect_sorted_rows(
        estimates_df, "mandate", "outcome", "effect_pct", "reason"
    )
    assert [row[:2] for row in effects] == list(
        product(["B20", "B30", "B35", "B40", "B50"], ["cpo_price", "exports"])
    )
    assert all(
        effect is None if reason else np.isfinite(effect)
        for _, _, effect, reason in effects
    )
    assert any(reason is None for *_, reason in effects) == (
        write is write_edge_case_tables
    )


def test_roc_auc_uses_unrounded_scores(spark):
    scores = [
        (0.50001, False),
        (0.50002, True),
        (0.50003, False),
        (0.50004, True),
        (0.50004, False),
    ]
    metrics_df = evaluate_risk_model(
        create_df(spark, "probability double, next_high boolean", scores)
    )
    assert metrics_df.first().area_under_roc == pytest.approx(3.5 / 6)


def test_risk_scores_have_no_lookahead_bias(spark, samples, tmp_path):
    cutoff = date(2024, 1, 1)
    prices = read_rows(samples / "sf0.001", "raw_prices")
    altered_dir = write_tables(
        tmp_path,
        raw_prices=[
            (*row[:2], 5000.0, 1.0) if row[1] > cutoff else row for row in prices
        ],
    )
    original_df, altered_df = (
        signals.substitution_risk_model(spark, folder).filter(
            f"month_date < '{cutoff}'"
        )
        for folder in (str(samples / "sf0.001"), altered_dir)
    )
    assert_rows_equal(altered_df, collect_sorted_rows(original_df))


@pytest.mark.parametrize(
    ("first_month", "chance"),
    [(96, 0.5), (93, 0.8)],
    ids=["no training", "one outcome"],
)
def test_risk_model_falls_back_to_smoothed_base_rate(
    spark, tmp_path, first_month, chance
):
    folder = write_tables(
        tmp_path,
        raw_prices=[
            (1, month(offset), 700.0, 710.0) for offset in range(first_month, 99)
        ],
    )
    assert (
        collect_sorted_rows(
            signals.substitution_risk_model(spark, folder), "probability"
        )
        == [(chance,)] * 2
    )
