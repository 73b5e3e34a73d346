"""Amount, time, extreme-signal and anomaly features, with cutoffs fitted once.

Cutoffs are fitted on the rows given (the training split in a run) and then
applied unchanged as literals, so applying them is one narrow projection that
Catalyst folds into the scan's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import config as C
from cardwatch.functions.columns import flag, hour_of_day, is_night
from cardwatch.operators.quantiles import approx_quantiles, exact_quantiles

def model_features(signals: Sequence[str] = C.SIGNAL_COLUMNS) -> tuple[str, ...]:
    """Names of the model features in table order: 66 for 28 signals, with both arrays spread."""
    return ("Time", *signals, "Amount", "log_amount", "is_high_amount", "is_very_high_amount", "is_micro_amount",
            "hour_proxy", "is_night_proxy", *[f"{v}_extreme" for v in signals], "extreme_v_count",
            "pca_anomaly_score")


MODEL_FEATURES = model_features()


@dataclass(frozen=True)
class Cutoffs:
    """Fitted feature cutoffs: three amount cutoffs and one tail cutoff per signal."""

    amount_micro: float | None
    amount_high: float | None
    amount_very_high: float | None
    signals: dict[str, float | None]

    def rows(self) -> list[tuple[str, float | None]]:
        """(cutoff_name, cutoff) in a fixed order: amounts first, then signals."""
        return [
            ("amount_micro", self.amount_micro),
            ("amount_high", self.amount_high),
            ("amount_very_high", self.amount_very_high),
        ] + list(self.signals.items())

    def to_dict(self) -> dict:
        return {
            "amount_micro": self.amount_micro,
            "amount_high": self.amount_high,
            "amount_very_high": self.amount_very_high,
            "signals": dict(self.signals),
        }

    @staticmethod
    def from_dict(d: dict) -> Cutoffs:
        return Cutoffs(d["amount_micro"], d["amount_high"], d["amount_very_high"], dict(d["signals"]))


def signal_columns(columns: Sequence[str]) -> list[str]:
    """Signal columns of a frame, an upper-case V and a number, in the order of the numbers."""
    return sorted((c for c in columns if c[0] == "V" and c[1:].isdecimal()), key=lambda c: int(c[1:]))


def _cutoff_specs(df: DataFrame, levels: dict[str, float], tail_level: float):
    columns = {"Amount": F.col("Amount")}
    specs = [("Amount", q) for q in levels.values()]
    signals = signal_columns(df.columns)
    for s in signals:
        columns[s] = F.abs(F.col(s))
        specs.append((s, tail_level))
    return columns, specs, signals


def fit_cutoffs(
    df: DataFrame,
    levels: dict[str, float] | None = None,
    tail_level: float = C.TAIL_LEVEL,
    approximate: bool = False,
) -> Cutoffs:
    """Fit amount cutoffs and per-signal tail cutoffs on all rows of ``df``.

    ``approximate`` trades exactness for bounded memory (rank error at most 1/4000).
    """
    levels = dict(levels or C.AMOUNT_LEVELS)
    columns, specs, signals = _cutoff_specs(df, levels, tail_level)
    fit = approx_quantiles if approximate else exact_quantiles
    q = fit(df, columns, specs)
    return Cutoffs(
        amount_micro=q[("Amount", levels["amount_micro"])],
        amount_high=q[("Amount", levels["amount_high"])],
        amount_very_high=q[("Amount", levels["amount_very_high"])],
        signals={s: q[(s, tail_level)] for s in signals},
    )


def _lit(x: float | None) -> Column:
    return F.lit(x).cast("double")


def amount_features(amount: Column, cut: Cutoffs) -> dict[str, Column]:
    """log_amount and the three strict amount flags (a NULL amount gives 0 flags)."""
    return {
        "log_amount": F.when(amount > F.lit(-1.0), F.log1p(amount)),
        "is_high_amount": flag(amount > _lit(cut.amount_high)),
        "is_very_high_amount": flag(amount > _lit(cut.amount_very_high)),
        "is_micro_amount": flag(amount < _lit(cut.amount_micro)),
    }


def time_features(columns: Sequence[str]) -> dict[str, Column]:
    """hour_proxy and is_night_proxy; with no Time column both are 0."""
    if "Time" not in columns:
        return {"hour_proxy": F.lit(0.0), "is_night_proxy": F.lit(0)}
    hour = hour_of_day(F.col("Time"))
    return {"hour_proxy": hour, "is_night_proxy": is_night(hour)}


def extreme_flags(columns: Sequence[str], cut: Cutoffs) -> list[tuple[str, Column]]:
    """One strict |Vj| > cutoff flag per fitted signal present in the frame."""
    return [
        (f"{s}_extreme", flag(F.abs(F.col(s)) > _lit(cut.signals[s])))
        for s in signal_columns(columns) if s in cut.signals
    ]


def anomaly_features(columns: Sequence[str], cut: Cutoffs) -> dict[str, Column]:
    """extreme_v_count and pca_anomaly_score (mean |Vj| over non-NULL signals)."""
    flags = [c for _, c in extreme_flags(columns, cut)]
    signals = signal_columns(columns)
    if not flags:
        return {"extreme_v_count": F.lit(0), "pca_anomaly_score": F.lit(0.0)}
    count = flags[0]
    for f in flags[1:]:
        count = count + f
    total = None
    present = None
    for s in signals:
        a = F.coalesce(F.abs(F.col(s)), F.lit(0.0))
        n = F.when(F.col(s).isNotNull(), F.lit(1)).otherwise(F.lit(0))
        total = a if total is None else total + a
        present = n if present is None else present + n
    return {
        "extreme_v_count": count,
        "pca_anomaly_score": F.try_divide(total, present.cast("double")),
    }


def feature_table(df: DataFrame, cut: Cutoffs, keep: Sequence[str] = ("Class",)) -> DataFrame:
    """The feature table: txn_id, the features (signals and flags as arrays), plus ``keep``.

    The arrays hold the signals that ``cut`` was fitted on, in the order of their numbers.
    Raw values are kept as given; NULL stays NULL. One projection.
    """
    cols = df.columns
    amount = amount_features(F.col("Amount"), cut)
    time = time_features(cols)
    anomaly = anomaly_features(cols, cut)
    signals = signal_columns(cut.signals)
    v = F.array(*[F.col(s).cast("double") if s in cols else F.lit(None).cast("double") for s in signals])
    flags = dict(extreme_flags(cols, cut))
    v_extreme = F.array(*[flags.get(f"{s}_extreme", F.lit(0)) for s in signals])
    time_col = F.col("Time") if "Time" in cols else F.lit(None).cast("double")
    out = [
        F.col("txn_id"), time_col.alias("Time"), v.alias("v"), F.col("Amount"),
        amount["log_amount"].alias("log_amount"),
        amount["is_high_amount"].alias("is_high_amount"),
        amount["is_very_high_amount"].alias("is_very_high_amount"),
        amount["is_micro_amount"].alias("is_micro_amount"),
        time["hour_proxy"].alias("hour_proxy"),
        time["is_night_proxy"].alias("is_night_proxy"),
        v_extreme.alias("v_extreme"),
        anomaly["extreme_v_count"].alias("extreme_v_count"),
        anomaly["pca_anomaly_score"].alias("pca_anomaly_score"),
    ]
    out += [F.col(k) for k in keep if k in cols]
    return df.select(*out)
