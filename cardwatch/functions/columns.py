"""Column builders: the row-level rules of scoring, triage and reporting.

All are native Catalyst expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch import config as C


def col_or_zero(columns: Iterable[str], name: str) -> Column:
    """The named column, or a literal 0 when the frame has no such column."""
    return F.col(name) if name in set(columns) else F.lit(0)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    return F.nanvl(c, F.lit(None).cast("double"))


def flag(condition: Column) -> Column:
    """A 0/1 integer flag; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def rounded_ratio(num: Column, den: Column, places: int = 6) -> Column:
    """Exact count ratio rounded half up to ``places`` decimals; 0 when den is 0.

    Computed in integers, (2 * 10^places * num + den) div (2 * den), so the
    rounding is taken from the exact ratio rather than from a binary double.
    """
    scale = 10 ** places
    n = num.cast("long")
    d2 = F.lit(2) * den.cast("long")
    top = F.lit(2 * scale) * n + den.cast("long")
    # top - (top mod d2) is an exact multiple of d2; the quotient is at most
    # about 10^places, so rounding the double quotient recovers it exactly.
    quotient = F.round((top - F.pmod(top, d2)) / d2)
    return F.when(d2 > 0, quotient / F.lit(float(scale))).otherwise(F.lit(0.0))


def alert_flag(p: Column, threshold: float) -> Column:
    """1 when the score is at or above the threshold (inclusive), else 0."""
    return flag(p >= F.lit(float(threshold)))


def risk_band(p: Column) -> Column:
    """Fixed risk band of a score; a NULL score is in the lowest band."""
    expr = None
    for name, edge in C.RISK_BANDS:
        cond = p >= F.lit(edge)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(C.LOWEST_BAND))


def review_priority(band: Column) -> Column:
    """Review priority of a risk band."""
    expr = None
    for name, (priority, _) in C.BAND_ROUTING.items():
        expr = F.when(band == name, priority) if expr is None else expr.when(band == name, priority)
    return expr


def recommended_action(band: Column) -> Column:
    """Recommended investigator action of a risk band."""
    expr = None
    for name, (_, action) in C.BAND_ROUTING.items():
        expr = F.when(band == name, action) if expr is None else expr.when(band == name, action)
    return expr


def monitoring_mode(threshold: Column) -> Column:
    """Monitoring posture implied by an alert threshold (upper-inclusive edges)."""
    expr = None
    for name, edge in C.MODE_EDGES:
        cond = threshold <= F.lit(edge)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(C.MODE_OTHERWISE))


def alert_reason(columns: Iterable[str], p: Column, gate: float = 0.70) -> Column:
    """Ordered plain-language reasons for a score, or the routine default.

    Five slots, at most one phrase each, joined with ' | '. A feature column
    that the frame lacks counts as 0.
    """
    cols = list(columns)
    very_high = col_or_zero(cols, "is_very_high_amount")
    high = col_or_zero(cols, "is_high_amount")
    micro = col_or_zero(cols, "is_micro_amount")
    night = col_or_zero(cols, "is_night_proxy")
    k = col_or_zero(cols, "extreme_v_count")
    hot = p >= F.lit(gate)
    slots = [
        F.when(p >= F.lit(0.90), F.lit(C.REASON_CRITICAL)).when(hot, F.lit(C.REASON_HIGH_RISK)),
        F.when(very_high == 1, F.lit(C.REASON_VERY_HIGH_AMOUNT))
        .when(high == 1, F.lit(C.REASON_HIGH_AMOUNT)),
        F.when((micro == 1) & hot, F.lit(C.REASON_MICRO)),
        F.when((night == 1) & hot, F.lit(C.REASON_OFF_HOURS)),
        F.when(k >= 3, F.lit(C.REASON_MULTI_PCA)).when((k >= 1) & hot, F.lit(C.REASON_PCA)),
    ]
    joined = F.concat_ws(C.REASON_SEPARATOR, *slots)
    return F.when(joined == "", F.lit(C.REASON_DEFAULT)).otherwise(joined)


def hour_of_day(seconds: Column) -> Column:
    """floor(seconds / 3600) mod 24, never negative, as a double; NULL stays NULL."""
    return F.pmod(F.floor(seconds / F.lit(3600.0)), F.lit(24)).cast("double")


def is_night(hour: Column) -> Column:
    """1 when the hour is an off-hour, else 0 (0 for a NULL hour)."""
    return flag(hour.isin(*[float(h) for h in C.NIGHT_HOURS]))
