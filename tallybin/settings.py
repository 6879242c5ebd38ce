"""Dates, thresholds and assumptions. Every job takes a `Settings`; `DEFAULTS` is used when none is given."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class Calendar:
    """Historical date range and milestone dates. Weeks start on Monday and indexes are zero-based."""

    history_start: date = date(2023, 1, 1)
    cleanup_start: date = date(2025, 10, 22)
    reasons_required_from: date = date(2025, 11, 18)
    named_logins_from: date = date(2025, 12, 9)
    cleanup_end: date = date(2025, 12, 31)
    go_live: date = date(2026, 1, 1)
    as_of: date = date(2026, 6, 30)
    report_year: int = 2025
    validation_weeks: int = 26

    def __post_init__(self):
        if (
            not self.history_start
            <= self.cleanup_start
            < self.cleanup_end
            < self.go_live
            <= self.as_of
        ):
            raise ValueError(
                "expected history_start <= cleanup_start < cleanup_end < go_live <= as_of"
            )

    @property
    def report_period(self) -> tuple[date, date]:
        return self.last_years(1)

    def last_years(self, num_years: int) -> tuple[date, date]:
        """Return the inclusive date range of the `num_years` calendar years ending with the report year."""
        return date(self.report_year - num_years + 1, 1, 1), date(
            self.report_year, 12, 31
        )

    def before_cleanup(self, num_days: int) -> tuple[date, date]:
        """Return the inclusive date range of the `num_days` days before the cleanup starts."""
        return self.cleanup_start - timedelta(num_days), self.cleanup_start - timedelta(
            1
        )

    def month_index(self, day: date) -> int:
        return (
            12 * (day.year - self.history_start.year)
            + day.month
            - self.history_start.month
        )

    def month_start(self, index: int) -> date:
        years, month = divmod(self.history_start.month - 1 + index, 12)
        return date(self.history_start.year + years, month + 1, 1)

    @property
    def month_count(self) -> int:
        return self.month_index(self.as_of) + 1

    @property
    def live_months(self) -> list[date]:
        """Start date of each month from go-live through `as_of`."""
        return [
            self.month_start(index)
            for index in range(self.month_index(self.go_live), self.month_count)
        ]

    @property
    def first_monday(self) -> date:
        return self.history_start - timedelta(self.history_start.weekday())

    def week_index(self, day: date) -> int:
        return (day - self.first_monday).days // 7

    @property
    def week_count(self) -> int:
        """Number of weeks of history, including the current partial week."""
        return self.week_index(self.as_of) + 1

    @property
    def complete_weeks(self) -> int:
        return self.week_index(self.as_of + timedelta(1))

    @property
    def go_live_week(self) -> int:
        return self.week_index(self.go_live)

    @property
    def test_week(self) -> int:
        """Index of the first holdout week, which starts on the report year's first Monday."""
        return self.week_index(date(self.report_year, 1, 7))

    @property
    def validation_week(self) -> int:
        return self.test_week - self.validation_weeks

    @property
    def forward_origins(self) -> list[date]:
        """Origin dates of the live forecasts: go-live and every subsequent Monday."""
        weeks = range(self.go_live_week, self.week_count)
        return [
            max(self.go_live, self.first_monday + timedelta(weeks=week))
            for week in weeks
        ]

    @property
    def retrain_origins(self) -> list[date]:
        """First live forecast origin of each month."""
        first_origin_by_month: dict[int, date] = {}
        for origin in self.forward_origins:
            first_origin_by_month.setdefault(self.month_index(origin), origin)
        return list(first_origin_by_month.values())


@dataclass(frozen=True)
class AuditRules:
    """Audit error thresholds and parameters for recomputing reorder points during the cleanup."""

    dormant_months: int = 24
    dormant_postings: int = 1
    min_receipts: int = 3
    stale_lead_days: int = 3
    stale_point_units: float = 5
    stale_point_share: float = 0.30
    chronic_write_offs: int = 3
    chronic_days: int = 365
    phantom_age_days: int = 90
    recent_count_days: int = 90
    count_tolerance: float = 0.05
    count_months: Mapping[str, int] = field(
        default_factory=lambda: {"A": 1, "B": 3, "C": 12}
    )
    outlier_score: float = 3.5
    duplicate_similarity: float = 0.8
    free_text_similarity: float = 0.62
    usage_days: int = 1080
    default_lead_days: int = 21
    min_lead_days: int = 9
    safety_factors: Mapping[str, float] = field(
        default_factory=lambda: {"A": 2.054, "B": 1.645, "C": 1.282}
    )
    expected_rows: Mapping[str, tuple] = field(
        default_factory=lambda: {
            "inventory_transactions": (150_000, 260_000),
            "purchase_orders": (15_000, 40_000),
            "production_orders": (5_000, 7_500),
            "service_orders": (3_500, 5_500),
        }
    )


@dataclass(frozen=True)
class ClassRules:
    """Thresholds for demand pattern (Syntetos, Boylan and Croston, 2005) and ABC classification.

    Pattern, class and annual demand are also model features. By default they use demand up to the as-of date,
    which leaks future data into backtests. Set `withheld_months` to exclude that many of the most recent months.
    """

    sparse_interval: float = 1.32
    variable_cv2: float = 0.49
    a_share: float = 0.80
    b_share: float = 0.95
    withheld_months: int = 0


@dataclass(frozen=True)
class PolicyRules:
    """Costs, service targets and limits for reorder points, lot sizes and the buyers' queue."""

    order_line_cost: float = 35
    holding_rate: float = 0.25
    min_lot_days: int = 14
    max_lot_days: int = 120
    line_fill: float = 0.99
    other_fill: float = 0.985
    max_safety_factor: float = 4.0
    min_exposed_share: float = 0.05
    hold_band: float = 0.20
    order_soon_days: int = 14
    on_order_days: int = 90
    imminent_days: int = 7
    deferral_days: int = 28
    min_lead_samples: int = 4
    lead_window_days: int = 180
    order_span_days: int = 5
    order_max_lines: int = 20
    max_order_lots: int = 4
    order_pause_days: int = 4
    rule_lot_days: int = 135
    service_levels: Mapping[str, float] = field(
        default_factory=lambda: {"A": 0.98, "B": 0.95, "C": 0.90}
    )
    rule_factors: Mapping[str, float] = field(
        default_factory=lambda: {"A": 2.05, "B": 1.64, "C": 1.28}
    )
    front_page: Mapping[str, int] = field(
        default_factory=lambda: {"ORDER NOW": 16, "ORDER SOON": 4, "OK": 2}
    )


@dataclass(frozen=True)
class MonitoringRules:
    """Monthly thresholds on live forecasts that trigger an investigation or retraining."""

    mature_share: float = 0.80
    min_segment_rows: int = 150
    max_bias: float = 0.10
    wape_margin: float = 0.03
    segment_wape_margin: float = 0.05
    max_fill_gap: float = 0.01
    drift_distance: float = 0.10
    max_drifted_features: int = 3


@dataclass(frozen=True)
class CostAssumptions:
    """Assumptions for the costs of bad data that are estimated rather than measured."""

    carrying_rate: float = 0.22
    normal_supply_days: int = 75
    excess_supply_days: int = 360
    labor_hours: float = 700
    labor_rate: float = 38


@dataclass(frozen=True)
class TuningConfig:
    """Random hyperparameter search config: trials per model type and a (low, high) range per parameter.

    The top 1/`cull` of the trials advance from a screening round. The sampled number of trees or boosting rounds
    is an upper bound: a tree is kept only if it reduces validation loss by the fraction `min_gain`, so with 0 a
    forest keeps every tree. Boosting stops early after `patience` rounds without improvement.

    `standing` is the default model for monthly retraining when no search has saved other hyperparameters, and
    `ablation` is the boosted model used to compare cleaning tiers. With `start_from_rate`, a model fits the residual
    from last year's rate. Training data is split into partitions of at most about `rows_per_task` rows regardless of
    cluster size, because trees sample rows per partition. Above 400,000 rows, deep forests and screening-round
    forests use partitions up to eight times as large. Every tree split uses statistics from all partitions.
    """

    trials: int = 12
    monthly_trials: int = 15
    cull: int = 4
    min_gain: float = 2e-4
    patience: int = 10
    seed: int = 42
    boosted_margin: float = 0.005
    forecast_ceiling: float = 4.0
    start_from_rate: bool = False
    rows_per_task: int = 50_000
    explained_rows: int = 1500
    background_rows: int = 100
    standing: Mapping = field(
        default_factory=lambda: {
            "kind": "forest",
            "params": {"numTrees": 150, "maxDepth": 8, "minInstancesPerNode": 4},
        }
    )
    ablation: Mapping[str, float] = field(
        default_factory=lambda: {
            "maxIter": 450,
            "maxDepth": 6,
            "stepSize": 0.05,
            "subsamplingRate": 0.85,
            "featureSubsetStrategy": 0.8,
            "minInstancesPerNode": 3,
        }
    )
    ridge: Mapping[str, tuple] = field(
        default_factory=lambda: {"regParam": (1e-6, 1e-1)}
    )
    forest: Mapping[str, tuple] = field(
        default_factory=lambda: {
            "numTrees": (150, 400),
            "maxDepth": (5, 16),
            "minInstancesPerNode": (1, 8),
        }
    )
    boosted: Mapping[str, tuple] = field(
        default_factory=lambda: {
            "maxIter": (250, 600),
            "maxDepth": (3, 8),
            "stepSize": (0.02, 0.15),
            "subsamplingRate": (0.7, 1.0),
            "featureSubsetStrategy": (0.6, 1.0),
            "minInstancesPerNode": (1, 8),
        }
    )


@dataclass(frozen=True)
class Settings:
    calendar: Calendar = field(default_factory=Calendar)
    audit: AuditRules = field(default_factory=AuditRules)
    classes: ClassRules = field(default_factory=ClassRules)
    policy: PolicyRules = field(default_factory=PolicyRules)
    monitoring: MonitoringRules = field(default_factory=MonitoringRules)
    costs: CostAssumptions = field(default_factory=CostAssumptions)
    tuning: TuningConfig = field(default_factory=TuningConfig)

    def updated(self, overrides: Mapping[str, Mapping]) -> Settings:
        """Return a copy with JSON-style overrides applied, such as `{"calendar": {"as_of": "2026-09-30"}}`."""
        return _apply_overrides(self, overrides)


def _apply_overrides(current, override):
    if isinstance(current, date) and isinstance(override, str):
        return date.fromisoformat(override)
    if not is_dataclass(current):
        return override
    if unknown_keys := set(override) - {setting.name for setting in fields(current)}:
        raise ValueError(
            f"{type(current).__name__} has no setting {', '.join(sorted(unknown_keys))}"
        )
    return replace(
        current,
        **{
            key: _apply_overrides(getattr(current, key), value)
            for key, value in override.items()
        },
    )


DEFAULTS = Settings()
