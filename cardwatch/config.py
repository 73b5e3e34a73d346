"""Column roles and the fixed business constants of the fraud workload.

Everything that decides a result lives here, so jobs take it as a default
and callers can override it without touching the logic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Signal columns of the card feed: anonymised principal components V1..V28.
SIGNAL_COLUMNS: tuple[str, ...] = tuple(f"V{j}" for j in range(1, 29))

# Candidate alert thresholds of the sweep, as exact decimal literals.
SWEEP_THRESHOLDS: tuple[float, ...] = (0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90)

# Amount quantile levels: micro (5%), high (95%), very high (99%).
AMOUNT_LEVELS: dict[str, float] = {
    "amount_micro": 0.05,
    "amount_high": 0.95,
    "amount_very_high": 0.99,
}

# Tail level of a signal's absolute value beyond which it counts as extreme.
TAIL_LEVEL = 0.99

# Hours of day that count as off-hours.
NIGHT_HOURS: tuple[int, ...] = (23, 0, 1, 2, 3, 4)

# Risk band lower edges on the fraud probability, highest first.
RISK_BANDS: tuple[tuple[str, float], ...] = (
    ("Critical", 0.90),
    ("High", 0.70),
    ("Medium", 0.30),
)
LOWEST_BAND = "Low"

# Review routing per band: (review_priority, recommended_action).
BAND_ROUTING: dict[str, tuple[str, str]] = {
    "Critical": ("Immediate", "Escalate for immediate manual review"),
    "High": ("Same Day", "Review account activity and transaction context"),
    "Medium": ("Queue", "Queue for analyst review if capacity allows"),
    "Low": ("Monitor", "No immediate action; keep monitoring"),
}

# Alert reason phrases, joined in slot order with REASON_SEPARATOR.
REASON_SEPARATOR = " | "
REASON_CRITICAL = "Critical model score"
REASON_HIGH_RISK = "Above high-risk threshold"
REASON_VERY_HIGH_AMOUNT = "Very high transaction amount"
REASON_HIGH_AMOUNT = "High transaction amount"
REASON_MICRO = "Micro-transaction anomaly"
REASON_OFF_HOURS = "Off-hours activity"
REASON_MULTI_PCA = "Multiple PCA anomaly signals"
REASON_PCA = "PCA anomaly present"
REASON_DEFAULT = "Routine flag"

# Monitoring posture by threshold: upper-inclusive edges.
MODE_EDGES: tuple[tuple[str, float], ...] = (("Aggressive", 0.30), ("Balanced", 0.50))
MODE_OTHERWISE = "High Precision"

# Investigator column order of the alert queue (present columns only).
QUEUE_FRONT_COLUMNS: tuple[str, ...] = (
    "fraud_probability", "risk_band", "review_priority", "alert_reason",
    "recommended_action", "actual_fraud", "Amount", "log_amount", "is_high_amount",
    "is_very_high_amount", "is_micro_amount", "is_night_proxy", "extreme_v_count",
    "pca_anomaly_score", "Time", "hour_proxy",
)

PRODUCTION_RUN = "rf400_d10_v3"
CHALLENGER_RUN = "rf400_d10_v4"


@dataclass(frozen=True)
class FraudConfig:
    """Parameters of a fraud scoring and triage run."""

    seed: int = 42
    train_percent: int = 60
    alert_threshold: float = 0.50
    reason_gate: float = 0.70
    precision_floor: float = 0.40
    thresholds: tuple[float, ...] = SWEEP_THRESHOLDS
    amount_levels: dict[str, float] = field(default_factory=lambda: dict(AMOUNT_LEVELS))
    tail_level: float = TAIL_LEVEL
    queue_size: int = 100
    # Random forest: 400 trees, depth at most 10, at least 2 rows per leaf.
    num_trees: int = 400
    max_depth: int = 10
    min_rows_per_leaf: int = 2
    max_bins: int = 64
    production_run: str = PRODUCTION_RUN
    challenger_run: str = CHALLENGER_RUN
