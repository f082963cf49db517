"""Pipeline settings that can be overridden without code changes."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import date

# Quote tickers, keyed by target column. Currencies are quoted in USD per local unit.
TICKERS = {
    "usd_myr": "MYRUSD=X",
    "usd_idr": "IDRUSD=X",
    "usd_inr": "INRUSD=X",
    "usd_cny": "CNYUSD=X",
    "brent_crude_usd": "BZ=F",
    "soybean_futures_usd": "ZS=F",
}

# Biodiesel blending mandates and the months they took effect. The number is the blend percentage.
MANDATES = {
    "B20": date(2016, 1, 1),
    "B30": date(2020, 1, 1),
    "B35": date(2023, 2, 1),
    "B40": date(2024, 10, 1),
}

# Typical magnitude of each exchange rate, in local units per USD.
EXPECTED_RATES = {"usd_myr": 4.3, "usd_idr": 14500.0, "usd_inr": 78.0, "usd_cny": 6.8}


@dataclass(frozen=True)
class Settings:
    """Storage locations, calendar settings and thresholds for a run. Prices and spreads are in USD per tonne."""

    # Root directory for tables, exports and reports. If unset, each run gets a new one under `spark.checkpoint.dir`.
    warehouse_dir: str | None = None
    # Prefix for the `clean` and `mart` catalog database names.
    catalog_prefix: str = ""
    # Row count at which an upserted table is partitioned by year and series hash bucket, and the number of buckets.
    partition_from_rows: int = 50_000_000
    series_buckets: int = 16
    # Load only unprocessed downloads. A change to the settings or markets triggers a full reload.
    only_new_downloads: bool = True
    # Maximum bytes of whole files per micro-batch, reduced if a table would otherwise yield too few batches.
    stream_batch_bytes: int = 4 << 30
    stream_batches: int = 3
    # Target rows per task for steps that aggregate or sort in memory.
    task_rows: int = 1_000_000
    # JDBC URL and options for the SQL database. If unset, local runs use an embedded database.
    database_url: str | None = None
    database_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    database_connections: int = 8

    # First date to load, index base month (index = 100), and first month of the market year.
    start_date: date = date(2015, 1, 1)
    base_month: date = date(2015, 1, 1)
    market_year_start_month: int = 10

    # Tickers and workbook columns to extract, and the rules that identify their units.
    tickers: Mapping[str, str] = field(default_factory=TICKERS.copy)
    tickers_in_cents: Sequence[str] = ("ZS=F",)
    currency_suffix: str = "=X"
    oil_keywords: Sequence[str] = ("palm", "soybean", "rapeseed", "sunflower", "canola")

    # Crude to gas oil conversion factors, and the biodiesel spreads at which the MARGINAL and COSTLY zones start.
    barrels_per_tonne: float = 7.3
    alternative_barrels_per_tonne: float = 7.33
    marginal_spread: float = 0.0
    costly_spread: float = 150.0
    # Z-score window size in rows, and the threshold beyond which a price is EXPENSIVE or CHEAP.
    cycle_rows: int = 36
    cycle_limit: float = 1.0
    # Spreads to soybean oil above which substitution risk is HIGH and MODERATE, respectively.
    high_risk_spread: float = -50.0
    moderate_risk_spread: float = -100.0
    # Blending mandates, the pre-mandate label and blend percentage, and the next expected mandate.
    mandates: Mapping[str, date] = field(default_factory=MANDATES.copy)
    before_mandates: str = "Pre-B20"
    blend_before_mandates: int = 15
    next_mandate: str = "B50"

    # Trade feed code for all palm oil, and the annual volume below which a flow is considered incomplete.
    palm_oil_trade_code: str = "1511"
    reliable_tonnes: float = 500_000.0
    # Area names to look up, and the top-N limits for buyers and latest months.
    area_search: Sequence[str] = ("Velmora", "Tessany", "Quorin")
    top_buyers: int = 3
    latest_months: int = 12

    # Data quality check thresholds.
    spot_tolerance: float = 1.0
    balance_tolerance: float = 1.0
    subtotal_tolerance_kg: float = 1000.0
    expected_rates: Mapping[str, float] = field(default_factory=EXPECTED_RATES.copy)
    redundant_correlation: float = 0.90
    bad_tick_deviations: float = 4.0
    backfill_days: int = 35
    frozen_days: int = 10
    stale_months: int = 2

    # Minimum observations to fit a series, first month of the holdout period, and model parameters.
    minimum_observations: int = 36
    holdout_start: date = date(2023, 1, 1)
    regime_count: int = 4
    backtest_months: Sequence[int] = (1, 3, 6, 12)

    @property
    def blends(self) -> dict[str, int]:
        """Blend percentages by label in chronological order, including the pre-mandate period and the next mandate."""
        names = [*sorted(self.mandates, key=self.mandates.get), self.next_mandate]
        return {
            self.before_mandates: self.blend_before_mandates,
            **{name: int(name.lstrip("B")) for name in names},
        }

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load settings from a TOML file keyed by field name, using defaults for omitted fields."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        unknown_keys = sorted(
            overrides.keys() - {setting.name for setting in fields(cls)}
        )
        if unknown_keys:
            raise ValueError(f"{path} has unknown settings: {', '.join(unknown_keys)}")
        return cls(**overrides)


DEFAULT_SETTINGS = Settings()
