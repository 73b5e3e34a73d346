"""Reference SQL of the jobs in ``jobs.py``, written for DuckDB over the raw tables.

Each constant states, in plain SQL over views named ``card_txns``,
``txn_scores`` and ``txn_csv_lines``, what the job of the same name returns;
the tests run both and compare. They are specifications, not the
implementation: the Spark jobs never run them.
"""

from __future__ import annotations

SIGNALS = [f"V{j}" for j in range(1, 29)]


def _nan(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


_DOUBLES = ["Time"] + SIGNALS + ["Amount"]

LATEST_TXNS = """
latest AS (
  SELECT * FROM card_txns
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC) = 1
)"""

VALID = f"""
valid AS (
  SELECT txn_id, {", ".join(_nan(c) for c in _DOUBLES)}, Class, batch_id, ingested_at
  FROM latest WHERE Class IN (0, 1)
)"""

CUTOFFS = f"""
cut AS (
  SELECT quantile_cont(Amount, 0.05) AS amount_micro,
         quantile_cont(Amount, 0.95) AS amount_high,
         quantile_cont(Amount, 0.99) AS amount_very_high,
         {", ".join(f"quantile_cont(abs({s}), 0.99) AS c_{s}" for s in SIGNALS)}
  FROM valid
)"""

_EXTREME = [f"CASE WHEN abs(x.{s}) > c.c_{s} THEN 1 ELSE 0 END" for s in SIGNALS]
_HOUR = "CAST(((CAST(floor(x.Time / 3600) AS BIGINT) % 24) + 24) % 24 AS DOUBLE)"

FEATURES = f"""
feat AS (
  SELECT x.txn_id, x.Time,
         [{", ".join(f"x.{s}" for s in SIGNALS)}] AS v,
         x.Amount,
         CASE WHEN x.Amount > -1 THEN ln(1 + x.Amount) END AS log_amount,
         CASE WHEN x.Amount > c.amount_high THEN 1 ELSE 0 END AS is_high_amount,
         CASE WHEN x.Amount > c.amount_very_high THEN 1 ELSE 0 END AS is_very_high_amount,
         CASE WHEN x.Amount < c.amount_micro THEN 1 ELSE 0 END AS is_micro_amount,
         {_HOUR} AS hour_proxy,
         CASE WHEN {_HOUR} IN (23, 0, 1, 2, 3, 4) THEN 1 ELSE 0 END AS is_night_proxy,
         CAST([{", ".join(_EXTREME)}] AS INTEGER[]) AS v_extreme,
         CAST({" + ".join(_EXTREME)} AS INTEGER) AS extreme_v_count,
         ({" + ".join(f"coalesce(abs(x.{s}), 0)" for s in SIGNALS)})
           / nullif({" + ".join(f"CASE WHEN x.{s} IS NULL THEN 0 ELSE 1 END" for s in SIGNALS)}, 0)
           AS pca_anomaly_score,
         x.Class
  FROM valid x CROSS JOIN cut c
)"""

CURRENT_SCORES = """
cur_scores AS (
  SELECT txn_id, model_run,
         CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS fraud_probability,
         scored_at
  FROM txn_scores
  QUALIFY row_number() OVER (PARTITION BY txn_id, model_run ORDER BY scored_at DESC) = 1
)"""

_P = "s.fraud_probability"
_REASON = f"""concat_ws(' | ',
    CASE WHEN {_P} >= 0.9 THEN 'Critical model score' WHEN {_P} >= 0.7 THEN 'Above high-risk threshold' END,
    CASE WHEN f.is_very_high_amount = 1 THEN 'Very high transaction amount'
         WHEN f.is_high_amount = 1 THEN 'High transaction amount' END,
    CASE WHEN f.is_micro_amount = 1 AND {_P} >= 0.7 THEN 'Micro-transaction anomaly' END,
    CASE WHEN f.is_night_proxy = 1 AND {_P} >= 0.7 THEN 'Off-hours activity' END,
    CASE WHEN f.extreme_v_count >= 3 THEN 'Multiple PCA anomaly signals'
         WHEN f.extreme_v_count >= 1 AND {_P} >= 0.7 THEN 'PCA anomaly present' END)"""
_BAND = (f"CASE WHEN {_P} >= 0.9 THEN 'Critical' WHEN {_P} >= 0.7 THEN 'High' "
         f"WHEN {_P} >= 0.3 THEN 'Medium' ELSE 'Low' END")

SCORED = f"""
scored AS (
  SELECT f.txn_id, f.Time, f.v, f.Amount, f.log_amount, f.is_high_amount, f.is_very_high_amount,
         f.is_micro_amount, f.hour_proxy, f.is_night_proxy, f.v_extreme, f.extreme_v_count,
         f.pca_anomaly_score, f.Class AS actual_fraud, {_P} AS fraud_probability,
         CASE WHEN {_P} >= 0.5 THEN 1 ELSE 0 END AS alert_flag,
         {_BAND} AS risk_band,
         CASE WHEN {_REASON} = '' THEN 'Routine flag' ELSE {_REASON} END AS alert_reason,
         CASE {_BAND} WHEN 'Critical' THEN 'Immediate' WHEN 'High' THEN 'Same Day'
              WHEN 'Medium' THEN 'Queue' ELSE 'Monitor' END AS review_priority,
         CASE {_BAND} WHEN 'Critical' THEN 'Escalate for immediate manual review'
              WHEN 'High' THEN 'Review account activity and transaction context'
              WHEN 'Medium' THEN 'Queue for analyst review if capacity allows'
              ELSE 'No immediate action; keep monitoring' END AS recommended_action
  FROM feat f JOIN cur_scores s
    ON f.txn_id = s.txn_id AND s.model_run = 'rf400_d10_v3' AND s.fraud_probability IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def half_up(num: str, den: str, places: int = 6) -> str:
    """Exact count ratio rounded half up, 0 for a zero denominator."""
    s = 10 ** places
    return (f"CASE WHEN ({den}) > 0 THEN CAST(((2 * {s} * CAST({num} AS HUGEINT) + ({den})) "
            f"// (2 * ({den}))) AS DOUBLE) / {s} ELSE 0.0 END")


SCORED_BASE = with_ctes(LATEST_TXNS, VALID, CUTOFFS, FEATURES, CURRENT_SCORES, SCORED)

VALID_TXNS_SQL = with_ctes(LATEST_TXNS, VALID) + "SELECT * FROM valid"

TXN_QUARANTINE_SQL = with_ctes(LATEST_TXNS) + """
SELECT txn_id, batch_id, ingested_at, Class FROM latest WHERE Class IS NULL OR Class NOT IN (0, 1)"""

CURRENT_SCORES_SQL = with_ctes(CURRENT_SCORES) + "SELECT * FROM cur_scores"

DATASET_PROFILE_SQL = with_ctes(LATEST_TXNS, VALID) + """
SELECT CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS frauds,
       count(*) FILTER (WHERE Class = 1) / count(*) AS fraud_rate
FROM valid"""

_SPLIT_COUNTS = with_ctes(LATEST_TXNS, VALID) + """,
classes AS (SELECT Class, count(*) AS n FROM valid GROUP BY Class),
sizes AS (
  SELECT Class, (6 * n + 5) // 10 AS tr, (n - (6 * n + 5) // 10) // 2 AS va,
         n - (6 * n + 5) // 10 - (n - (6 * n + 5) // 10) // 2 AS te
  FROM classes
),
per AS (
  SELECT 'train' AS split, Class, tr AS n FROM sizes
  UNION ALL SELECT 'validation', Class, va FROM sizes
  UNION ALL SELECT 'test', Class, te FROM sizes
)
"""

SPLIT_PROFILE_SQL = _SPLIT_COUNTS + """
SELECT split, CAST(sum(n) AS BIGINT) AS transactions,
       CAST(sum(n) FILTER (WHERE Class = 1) AS BIGINT) AS frauds,
       coalesce(sum(n) FILTER (WHERE Class = 1), 0) / sum(n) AS fraud_rate
FROM per GROUP BY split HAVING sum(n) > 0"""

COLUMN_NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    + (f"CAST(count(*) FILTER (WHERE isnan({c})) AS BIGINT) AS nans" if c in _DOUBLES
       else "CAST(0 AS BIGINT) AS nans")
    + " FROM card_txns"
    for c in ["txn_id"] + _DOUBLES + ["Class", "batch_id", "ingested_at"]
) + ")"

BATCH_LOAD_AUDIT_SQL = """
WITH firsts AS (SELECT txn_id, min(ingested_at) AS first_at FROM card_txns GROUP BY txn_id),
pairs AS (SELECT DISTINCT batch_id, txn_id, ingested_at FROM card_txns),
per_txn AS (
  SELECT p.batch_id, count(*) AS distinct_txns,
         count(*) FILTER (WHERE p.ingested_at > f.first_at) AS redelivered
  FROM pairs p JOIN firsts f USING (txn_id) GROUP BY p.batch_id
),
dist AS (SELECT batch_id, count(*) AS drows FROM (SELECT DISTINCT * FROM card_txns) GROUP BY batch_id),
direct AS (
  SELECT batch_id, max(ingested_at) AS ingested_at, count(*) AS rows,
         count(*) FILTER (WHERE Class IS NULL OR Class NOT IN (0, 1)) AS invalid_labels,
         min(CASE WHEN isnan(Time) THEN NULL ELSE Time END) AS min_time,
         max(CASE WHEN isnan(Time) THEN NULL ELSE Time END) AS max_time
  FROM card_txns GROUP BY batch_id
)
SELECT d.batch_id, d.ingested_at, CAST(d.rows AS BIGINT) AS rows,
       CAST(t.distinct_txns AS BIGINT) AS distinct_txns,
       CAST(d.rows - x.drows AS BIGINT) AS exact_copies,
       CAST(t.redelivered AS BIGINT) AS redelivered,
       CAST(d.invalid_labels AS BIGINT) AS invalid_labels, d.min_time, d.max_time
FROM direct d JOIN per_txn t USING (batch_id) JOIN dist x USING (batch_id)"""

SCORE_COVERAGE_SQL = with_ctes(LATEST_TXNS, VALID, CURRENT_SCORES) + """
SELECT r.model_run,
       CAST(count(*) FILTER (WHERE r.fraud_probability IS NOT NULL) AS BIGINT) AS scored,
       CAST(count(*) FILTER (WHERE r.fraud_probability IS NULL) AS BIGINT) AS null_scores,
       CAST(count(*) FILTER (WHERE r.fraud_probability IS NOT NULL AND v.txn_id IS NOT NULL) AS BIGINT)
         AS valid_scored,
       CAST((SELECT count(*) FROM valid)
            - count(*) FILTER (WHERE r.fraud_probability IS NOT NULL AND v.txn_id IS NOT NULL) AS BIGINT)
         AS valid_unscored,
       CAST(count(*) FILTER (WHERE r.txn_id NOT IN (SELECT txn_id FROM card_txns)) AS BIGINT) AS orphans
FROM cur_scores r LEFT JOIN valid v ON r.txn_id = v.txn_id
GROUP BY r.model_run"""

AMOUNT_CUTOFFS_SQL = with_ctes(LATEST_TXNS, VALID, CUTOFFS) + \
    "SELECT amount_micro, amount_high, amount_very_high FROM cut"

TAIL_CUTOFFS_SQL = with_ctes(LATEST_TXNS, VALID, CUTOFFS) + " UNION ALL ".join(
    f"SELECT '{s}' AS signal, c_{s} AS cutoff FROM cut" for s in SIGNALS)

FEATURE_TABLE_SQL = with_ctes(LATEST_TXNS, VALID, CUTOFFS, FEATURES) + "SELECT * FROM feat"

AMOUNT_FEATURES_SQL = with_ctes(LATEST_TXNS, VALID, CUTOFFS, FEATURES) + """
SELECT txn_id, Amount, log_amount, is_high_amount, is_very_high_amount, is_micro_amount FROM feat"""

TIME_FEATURES_SQL = with_ctes(LATEST_TXNS, VALID, CUTOFFS, FEATURES) + \
    "SELECT txn_id, Time, hour_proxy, is_night_proxy FROM feat"

EXTREME_FLAGS_SQL = with_ctes(LATEST_TXNS, VALID, CUTOFFS, FEATURES) + "SELECT txn_id, " + ", ".join(
    f"v_extreme[{j}] AS {s}_extreme" for j, s in enumerate(SIGNALS, start=1)) + " FROM feat"

ANOMALY_FEATURES_SQL = with_ctes(LATEST_TXNS, VALID, CUTOFFS, FEATURES) + \
    "SELECT txn_id, extreme_v_count, pca_anomaly_score FROM feat"

_RULES = """
  CASE WHEN is_very_high_amount = 1 THEN 1 ELSE 0 END AS rule_high_amount,
  CASE WHEN is_night_proxy = 1 AND extreme_v_count >= 2 THEN 1 ELSE 0 END AS rule_off_hours_anomaly,
  CASE WHEN is_micro_amount = 1 AND extreme_v_count >= 3 THEN 1 ELSE 0 END AS rule_micro_anomaly,
  CASE WHEN is_high_amount = 1 AND extreme_v_count >= 3 THEN 1 ELSE 0 END AS rule_big_anomaly_combo"""

RULE_FLAGS_SQL = with_ctes(LATEST_TXNS, VALID, CUTOFFS, FEATURES) + f"""
SELECT *, greatest(rule_high_amount, rule_off_hours_anomaly, rule_micro_anomaly,
                   rule_big_anomaly_combo) AS rules_alert
FROM (SELECT txn_id, {_RULES} FROM feat)"""

SCORED_TRANSACTIONS_SQL = SCORED_BASE + "SELECT * FROM scored"

ALERT_FLAG_SQL = SCORED_BASE + "SELECT txn_id, fraud_probability, alert_flag FROM scored"
RISK_BAND_SQL = SCORED_BASE + "SELECT txn_id, fraud_probability, risk_band FROM scored"
ALERT_REASON_SQL = SCORED_BASE + "SELECT txn_id, fraud_probability, alert_reason FROM scored"
REVIEW_ROUTING_SQL = SCORED_BASE + \
    "SELECT txn_id, risk_band, review_priority, recommended_action FROM scored"

_QUEUE_COLUMNS = ("fraud_probability, risk_band, review_priority, alert_reason, recommended_action, "
                  "actual_fraud, Amount, log_amount, is_high_amount, is_very_high_amount, "
                  "is_micro_amount, is_night_proxy, extreme_v_count, pca_anomaly_score, Time, "
                  "hour_proxy, v, v_extreme, alert_flag, txn_id")
_QUEUE_RANK = ("CAST(row_number() OVER (ORDER BY fraud_probability DESC, Amount DESC NULLS LAST, "
               "txn_id) AS INTEGER) AS queue_rank")

ALERT_QUEUE_SQL = SCORED_BASE + f"SELECT {_QUEUE_RANK}, {_QUEUE_COLUMNS} FROM scored WHERE alert_flag = 1"

TOP_ALERTS_SQL = SCORED_BASE + f"""
SELECT * FROM (SELECT {_QUEUE_RANK}, {_QUEUE_COLUMNS} FROM scored WHERE alert_flag = 1)
WHERE queue_rank <= 100"""

_THRESHOLDS = "(VALUES (0.3::DOUBLE), (0.4::DOUBLE), (0.5::DOUBLE), (0.6::DOUBLE), (0.7::DOUBLE), (0.8::DOUBLE), (0.9::DOUBLE)) t(threshold)"


def _sweep(source: str, by: str = "") -> str:
    key = f"{by}, " if by else ""
    group = f"GROUP BY {by}, t.threshold" if by else "GROUP BY t.threshold"
    return f"""
SELECT {key}threshold, a AS alerts_generated, {half_up('a', 'n')} AS alert_rate, tp AS frauds_caught,
       {half_up('tp', 'pos')} AS fraud_capture_rate, a - tp AS false_positives, pos - tp AS false_negatives,
       {half_up('tp', 'a')} AS precision, {half_up('tp', 'pos')} AS recall,
       {half_up('2 * tp', '2 * tp + (a - tp) + (pos - tp)')} AS f1
FROM (
  SELECT {key}t.threshold,
         CAST(count(*) AS BIGINT) AS n,
         CAST(count(*) FILTER (WHERE actual_fraud = 1) AS BIGINT) AS pos,
         CAST(count(*) FILTER (WHERE fraud_probability >= t.threshold) AS BIGINT) AS a,
         CAST(count(*) FILTER (WHERE fraud_probability >= t.threshold AND actual_fraud = 1) AS BIGINT) AS tp
  FROM {source} CROSS JOIN {_THRESHOLDS}
  {group}
)"""


THRESHOLD_SWEEP_SQL = SCORED_BASE + _sweep("scored")

MONITORING_MODE_SQL = f"""
SELECT threshold, CASE WHEN threshold <= 0.3 THEN 'Aggressive' WHEN threshold <= 0.5 THEN 'Balanced'
                       ELSE 'High Precision' END AS monitoring_mode
FROM {_THRESHOLDS}"""

_DETECTORS = ["rule_high_amount", "rule_off_hours_anomaly", "rule_micro_anomaly",
              "rule_big_anomaly_combo", "rules_alert", "alert_flag"]


def _scorecard(source: str, detectors: list[tuple[str, str]]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{name}' AS method, CAST(count(*) AS BIGINT) AS n, "
        f"CAST(count(*) FILTER (WHERE actual_fraud = 1) AS BIGINT) AS pos, "
        f"CAST(count(*) FILTER (WHERE {col} = 1) AS BIGINT) AS a, "
        f"CAST(count(*) FILTER (WHERE {col} = 1 AND actual_fraud = 1) AS BIGINT) AS tp FROM {source}"
        for name, col in detectors)
    return f"""
SELECT method, a AS alerts_generated, tp AS frauds_caught, a - tp AS false_positives,
       pos - tp AS false_negatives, {half_up('tp', 'a')} AS precision, {half_up('tp', 'pos')} AS recall,
       {half_up('2 * tp', '2 * tp + (a - tp) + (pos - tp)')} AS f1, {half_up('a', 'n')} AS alert_rate
FROM ({parts})"""


_SCORED_RULES = f"""(SELECT *, greatest(rule_high_amount, rule_off_hours_anomaly, rule_micro_anomaly,
                                        rule_big_anomaly_combo) AS rules_alert
                    FROM (SELECT *, {_RULES} FROM scored))"""

DETECTOR_SCORECARD_SQL = SCORED_BASE + _scorecard(_SCORED_RULES, [(d, d) for d in _DETECTORS])

RULES_VS_MODEL_SQL = SCORED_BASE + _scorecard(
    _SCORED_RULES, [("Rules baseline", "rules_alert"), ("Model (threshold=0.50)", "alert_flag")])

CONFUSION_MATRIX_SQL = SCORED_BASE + """
SELECT a.actual, p.predicted,
       CAST((SELECT count(*) FROM scored WHERE actual_fraud = a.actual AND alert_flag = p.predicted) AS BIGINT) AS n
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)"""

CLASSIFICATION_REPORT_SQL = SCORED_BASE + """,
c AS (
  SELECT CAST(count(*) FILTER (WHERE actual_fraud = 0 AND alert_flag = 0) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE actual_fraud = 0 AND alert_flag = 1) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE actual_fraud = 1 AND alert_flag = 0) AS DOUBLE) AS fn,
         CAST(count(*) FILTER (WHERE actual_fraud = 1 AND alert_flag = 1) AS DOUBLE) AS tp
  FROM scored
),
m AS (
  SELECT tn, fp, fn, tp, tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n,
         coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
         coalesce(2 * tn / nullif(2 * tn + fn + fp, 0), 0) AS f0,
         coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
         coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
  FROM c
)
SELECT '0' AS label, round(p0, 4) AS precision, round(r0, 4) AS recall, round(f0, 4) AS f1,
       CAST(s0 AS BIGINT) AS support FROM m
UNION ALL SELECT '1', round(p1, 4), round(r1, 4), round(f1, 4), CAST(s1 AS BIGINT) FROM m
UNION ALL SELECT 'accuracy', NULL, NULL, round(coalesce((tn + tp) / nullif(n, 0), 0), 4), CAST(n AS BIGINT) FROM m
UNION ALL SELECT 'macro avg', round((p0 + p1) / 2, 4), round((r0 + r1) / 2, 4), round((f0 + f1) / 2, 4),
                 CAST(n AS BIGINT) FROM m
UNION ALL SELECT 'weighted avg', round(coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0), 4),
                 round(coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0), 4),
                 round(coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), 4), CAST(n AS BIGINT) FROM m"""

_RANK_STATS = """
ranked AS (
  SELECT fraud_probability AS s,
         count(*) FILTER (WHERE actual_fraud = 1) AS pos,
         count(*) FILTER (WHERE actual_fraud <> 1) AS neg
  FROM {source} GROUP BY fraud_probability
),
cum AS (
  SELECT s, pos, neg,
         sum(pos) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp,
         sum(pos) OVER () AS P, sum(neg) OVER () AS N
  FROM ranked
)"""

ROC_AUC_SQL = SCORED_BASE + "," + _RANK_STATS.format(source="scored") + """
SELECT CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(CAST(neg AS DOUBLE) * (2.0 * tp - pos)) / (2.0 * max(P) * max(N)) END AS roc_auc
FROM cum"""

AVERAGE_PRECISION_SQL = SCORED_BASE + "," + _RANK_STATS.format(source="scored") + """
SELECT CASE WHEN max(P) > 0 THEN sum(CAST(pos AS DOUBLE) * tp / (tp + fp)) / max(P) END AS average_precision
FROM cum"""

PR_CURVE_SQL = SCORED_BASE + "," + _RANK_STATS.format(source="scored") + """
SELECT s AS threshold, CAST(tp AS DOUBLE) / (tp + fp) AS precision,
       CASE WHEN P > 0 THEN CAST(tp AS DOUBLE) / P ELSE 0.0 END AS recall
FROM cum
UNION ALL SELECT NULL, 1.0, 0.0"""

_ROUND6 = "round({x}, 6)"

RISK_BAND_SUMMARY_SQL = SCORED_BASE + """
SELECT risk_band, CAST(count(*) AS BIGINT) AS transactions, avg(fraud_probability) AS avg_probability,
       CAST(sum(actual_fraud) AS BIGINT) AS actual_frauds, avg(actual_fraud) AS fraud_rate,
       avg(Amount) AS avg_amount
FROM scored GROUP BY risk_band"""

QUEUE_SUMMARY_SQL = SCORED_BASE + """
SELECT review_priority, risk_band, CAST(count(*) AS BIGINT) AS alerts,
       CAST(sum(actual_fraud) AS BIGINT) AS actual_frauds, avg(Amount) AS avg_amount,
       avg(fraud_probability) AS avg_probability
FROM scored WHERE alert_flag = 1 GROUP BY review_priority, risk_band"""

REASON_SUMMARY_SQL = SCORED_BASE + """
SELECT alert_reason, CAST(count(*) AS BIGINT) AS alerts, CAST(sum(actual_fraud) AS BIGINT) AS actual_frauds,
       avg(actual_fraud) AS fraud_rate, avg(fraud_probability) AS avg_probability
FROM scored WHERE alert_flag = 1 GROUP BY alert_reason"""

HOURLY_SUMMARY_SQL = SCORED_BASE + """
SELECT hour_proxy, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(alert_flag) AS BIGINT) AS alerts,
       CAST(sum(actual_fraud) AS BIGINT) AS actual_frauds, avg(actual_fraud) AS fraud_rate
FROM scored WHERE hour_proxy IS NOT NULL GROUP BY hour_proxy"""

OPERATIONS_OVERVIEW_SQL = SCORED_BASE + f"""
SELECT 0.5::DOUBLE AS threshold, 'Balanced' AS monitoring_mode, a AS alerts, tp AS frauds_caught,
       a - tp AS false_positives, pos - tp AS false_negatives,
       {half_up('tp', 'a')} AS precision, {half_up('tp', 'pos')} AS recall,
       high_fraud_rate, critical_fraud_rate
FROM (
  SELECT CAST(count(*) FILTER (WHERE fraud_probability >= 0.5) AS BIGINT) AS a,
         CAST(count(*) FILTER (WHERE fraud_probability >= 0.5 AND actual_fraud = 1) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE actual_fraud = 1) AS BIGINT) AS pos,
         avg(actual_fraud) FILTER (WHERE risk_band = 'High') AS high_fraud_rate,
         avg(actual_fraud) FILTER (WHERE risk_band = 'Critical') AS critical_fraud_rate
  FROM scored
)"""

SQL_BAND_RATES_SQL = SCORED_BASE + f"""
SELECT risk_band, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(actual_fraud) AS BIGINT) AS actual_frauds,
       {half_up('sum(actual_fraud)', 'count(*)')} AS fraud_rate,
       round(avg(fraud_probability), 6) AS avg_probability
FROM scored GROUP BY risk_band"""

SQL_PRIORITY_ALERTS_SQL = SCORED_BASE + f"""
SELECT review_priority, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(actual_fraud) AS BIGINT) AS actual_frauds,
       {half_up('sum(actual_fraud)', 'count(*)')} AS fraud_rate
FROM scored WHERE alert_flag = 1 GROUP BY review_priority"""

SQL_TOP_REASONS_SQL = SCORED_BASE + f"""
SELECT alert_reason, CAST(count(*) AS BIGINT) AS alerts, CAST(sum(actual_fraud) AS BIGINT) AS actual_frauds,
       {half_up('sum(actual_fraud)', 'count(*)')} AS fraud_rate
FROM scored WHERE alert_flag = 1 GROUP BY alert_reason
ORDER BY alerts DESC, alert_reason LIMIT 10"""

SQL_HOURLY_SQL = SCORED_BASE + f"""
SELECT hour_proxy, CAST(count(*) AS BIGINT) AS transactions, CAST(sum(alert_flag) AS BIGINT) AS alerts,
       CAST(sum(actual_fraud) AS BIGINT) AS actual_frauds,
       {half_up('sum(actual_fraud)', 'count(*)')} AS fraud_rate
FROM scored GROUP BY hour_proxy"""

SQL_AMOUNT_BY_STATUS_SQL = SCORED_BASE + f"""
SELECT alert_flag, CAST(count(*) AS BIGINT) AS transactions, round(avg(Amount), 2) AS avg_amount,
       round(avg(fraud_probability), 6) AS avg_probability,
       {half_up('sum(actual_fraud)', 'count(*)')} AS fraud_rate
FROM scored GROUP BY alert_flag"""

CURRENT_ALERTS_SQL = SCORED_BASE + """
SELECT txn_id, fraud_probability, risk_band, alert_reason, review_priority, recommended_action
FROM scored WHERE alert_flag = 1"""

_FEATURE_EXPRS = (
    [("Time", "Time")] + [(s, f"v[{j}]") for j, s in enumerate(SIGNALS, start=1)]
    + [(c, c) for c in ("Amount", "log_amount", "is_high_amount", "is_very_high_amount",
                        "is_micro_amount", "hour_proxy", "is_night_proxy")]
    + [(f"{s}_extreme", f"v_extreme[{j}]") for j, s in enumerate(SIGNALS, start=1)]
    + [("extreme_v_count", "extreme_v_count"), ("pca_anomaly_score", "pca_anomaly_score")]
)

_MEDIANS = "medians AS (" + " UNION ALL ".join(
    f"SELECT {k} AS k, '{n}' AS feature, quantile_cont(CAST({e} AS DOUBLE), 0.5) AS median, "
    f"CAST(count(*) FILTER (WHERE {e} IS NULL) AS BIGINT) AS nulls_filled FROM feat"
    for k, (n, e) in enumerate(_FEATURE_EXPRS)) + ")"

MEDIAN_IMPUTE_SQL = with_ctes(LATEST_TXNS, VALID, CUTOFFS, FEATURES, _MEDIANS) + \
    "SELECT feature, median, nulls_filled FROM medians"

STANDARD_SCALE_SQL = with_ctes(LATEST_TXNS, VALID, CUTOFFS, FEATURES, _MEDIANS) + ", stats AS (" + \
    " UNION ALL ".join(
        f"SELECT '{n}' AS feature, avg(coalesce(CAST({e} AS DOUBLE), m.median)) AS mean, "
        f"stddev_pop(coalesce(CAST({e} AS DOUBLE), m.median)) AS std "
        f"FROM feat CROSS JOIN (SELECT median FROM medians WHERE k = {k}) m"
        for k, (n, e) in enumerate(_FEATURE_EXPRS)) + """)
SELECT feature, mean, std, CASE WHEN std = 0 THEN 1.0 ELSE std END AS divisor FROM stats"""

CLASS_WEIGHTS_SQL = with_ctes(LATEST_TXNS, VALID) + """
SELECT Class, CAST(count(*) AS BIGINT) AS transactions,
       (SELECT count(*) FROM valid) / (2.0 * count(*)) AS weight
FROM valid GROUP BY Class"""

RUN_COMPARISON_SQL = with_ctes(LATEST_TXNS, VALID, CURRENT_SCORES) + """,
paired AS (
  SELECT txn_id,
         max(fraud_probability) FILTER (WHERE model_run = 'rf400_d10_v3') AS p3,
         max(fraud_probability) FILTER (WHERE model_run = 'rf400_d10_v4') AS p4
  FROM cur_scores GROUP BY txn_id
),
pairs AS (
  SELECT 'rf400_d10_v3' AS model_run, b.p3 AS fraud_probability, v.Class AS actual_fraud
  FROM paired b JOIN valid v USING (txn_id) WHERE b.p3 IS NOT NULL AND b.p4 IS NOT NULL
  UNION ALL
  SELECT 'rf400_d10_v4', b.p4, v.Class
  FROM paired b JOIN valid v USING (txn_id) WHERE b.p3 IS NOT NULL AND b.p4 IS NOT NULL
),
ranked AS (
  SELECT model_run, fraud_probability AS s,
         count(*) FILTER (WHERE actual_fraud = 1) AS pos,
         count(*) FILTER (WHERE actual_fraud <> 1) AS neg
  FROM pairs GROUP BY model_run, fraud_probability
),
cum AS (
  SELECT model_run, s, pos, neg,
         sum(pos) OVER (PARTITION BY model_run ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS tp,
         sum(neg) OVER (PARTITION BY model_run ORDER BY s DESC ROWS UNBOUNDED PRECEDING) AS fp,
         sum(pos) OVER (PARTITION BY model_run) AS P, sum(neg) OVER (PARTITION BY model_run) AS N
  FROM ranked
),
aucs AS (
  SELECT model_run,
         CASE WHEN max(P) > 0 AND max(N) > 0
              THEN sum(CAST(neg AS DOUBLE) * (2.0 * tp - pos)) / (2.0 * max(P) * max(N)) END AS roc_auc,
         CASE WHEN max(P) > 0 THEN sum(CAST(pos AS DOUBLE) * tp / (tp + fp)) / max(P) END AS average_precision
  FROM cum GROUP BY model_run
),
counts AS (
  SELECT model_run, CAST(count(*) AS BIGINT) AS transactions,
         CAST(count(*) FILTER (WHERE actual_fraud = 1) AS BIGINT) AS frauds,
         CAST(count(*) FILTER (WHERE fraud_probability >= 0.5) AS BIGINT) AS alerts,
         CAST(count(*) FILTER (WHERE fraud_probability >= 0.5 AND actual_fraud = 1) AS BIGINT) AS frauds_caught
  FROM pairs GROUP BY model_run
)
SELECT c.model_run, c.transactions, c.frauds, a.roc_auc, a.average_precision, c.alerts, c.frauds_caught,
       """ + half_up("c.frauds_caught", "c.alerts") + """ AS precision,
       """ + half_up("c.frauds_caught", "c.frauds") + """ AS recall
FROM counts c JOIN aucs a USING (model_run)"""

RUN_ALERT_AGREEMENT_SQL = with_ctes(LATEST_TXNS, VALID, CURRENT_SCORES) + """,
paired AS (
  SELECT p.txn_id, v.Class AS actual_fraud,
         CASE WHEN p.p3 >= 0.5 THEN 1 ELSE 0 END AS a3, CASE WHEN p.p4 >= 0.5 THEN 1 ELSE 0 END AS a4
  FROM (
    SELECT txn_id,
           max(fraud_probability) FILTER (WHERE model_run = 'rf400_d10_v3') AS p3,
           max(fraud_probability) FILTER (WHERE model_run = 'rf400_d10_v4') AS p4
    FROM cur_scores GROUP BY txn_id
  ) p JOIN valid v USING (txn_id)
  WHERE p.p3 IS NOT NULL AND p.p4 IS NOT NULL
)
SELECT x.production_alert, z.challenger_alert,
       CAST((SELECT count(*) FROM paired WHERE a3 = x.production_alert AND a4 = z.challenger_alert) AS BIGINT)
         AS transactions,
       CAST((SELECT count(*) FROM paired WHERE a3 = x.production_alert AND a4 = z.challenger_alert
             AND actual_fraud = 1) AS BIGINT) AS frauds
FROM (VALUES (0), (1)) x(production_alert) CROSS JOIN (VALUES (0), (1)) z(challenger_alert)"""

SCORE_DRIFT_SQL = """
WITH logged AS (SELECT DISTINCT txn_id, model_run, scored_at, fraud_probability FROM txn_scores),
clean AS (
  SELECT model_run, CAST(scored_at AS DATE) AS score_date,
         CASE WHEN isnan(fraud_probability) THEN NULL ELSE fraud_probability END AS p
  FROM logged
)
SELECT model_run, score_date, CAST(count(p) AS BIGINT) AS scores,
       CAST(count(*) FILTER (WHERE p IS NULL) AS BIGINT) AS null_scores, avg(p) AS mean_score,
       CASE WHEN count(p) > 0 THEN count(*) FILTER (WHERE p >= 0.5) / count(p) END AS alert_share,
       CASE WHEN count(p) > 0 THEN count(*) FILTER (WHERE p >= 0.7) / count(p) END AS high_risk_share
FROM clean GROUP BY model_run, score_date"""

QUEUE_CAPACITY_SQL = SCORED_BASE + """,
per AS (
  SELECT CAST(c.scored_at AS DATE) AS score_date, s.review_priority,
         CAST(count(*) AS BIGINT) AS alerts, CAST(sum(s.actual_fraud) AS BIGINT) AS actual_frauds
  FROM scored s JOIN cur_scores c ON s.txn_id = c.txn_id AND c.model_run = 'rf400_d10_v3'
  WHERE s.alert_flag = 1
  GROUP BY 1, 2
),
ranked AS (
  SELECT *, coalesce(sum(alerts) OVER (
           PARTITION BY score_date
           ORDER BY CASE review_priority WHEN 'Immediate' THEN 0 WHEN 'Same Day' THEN 1
                    WHEN 'Queue' THEN 2 WHEN 'Monitor' THEN 3 ELSE 4 END, review_priority
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM per
)
SELECT score_date, review_priority, alerts, actual_frauds,
       CAST(least(alerts, greatest(20 - before, 0)) AS BIGINT) AS reviewed,
       CAST(alerts - least(alerts, greatest(20 - before, 0)) AS BIGINT) AS unreviewed
FROM ranked"""

LATE_ARRIVAL_SQL = """
WITH starts AS (SELECT DISTINCT batch_id, window_start FROM load_batches),
rows_in AS (
    SELECT t.batch_id, t.ingested_at, s.window_start,
           CASE WHEN isfinite(t."Time") THEN CAST(floor(t."Time" / 3600) AS BIGINT) + 1 END AS hours
    FROM card_txns t LEFT JOIN starts s USING (batch_id))
SELECT batch_id,
       CAST(floor((epoch_us(ingested_at) - epoch_us(window_start) - hours * 3600000000) / 3600000000.0) AS BIGINT)
           AS hours_late,
       count(*) AS rows
FROM rows_in GROUP BY ALL
"""

_CONTENT = ["Time", *SIGNALS, "Amount"]
TXN_VERSIONS_SQL = f"""
WITH deliveries AS (
    SELECT DISTINCT txn_id, ingested_at, "Class",
           {", ".join(f'CASE WHEN NOT isnan("{c}") THEN "{c}" + 0.0 END AS "{c}"' for c in _CONTENT)}
    FROM card_txns),
marked AS (
    SELECT *, [{", ".join(f'"{c}"' for c in [*_CONTENT, 'Class'])}] AS content FROM deliveries),
changed AS (
    SELECT *, lag(content) OVER by_time AS before, row_number() OVER by_time AS nth FROM marked
    WINDOW by_time AS (PARTITION BY txn_id ORDER BY ingested_at))
SELECT txn_id, CAST(row_number() OVER by_time AS INTEGER) AS version, ingested_at AS valid_from,
       lead(ingested_at) OVER by_time AS valid_to, {", ".join(f'"{c}"' for c in _CONTENT)}, "Class"
FROM changed WHERE nth = 1 OR content IS DISTINCT FROM before
WINDOW by_time AS (PARTITION BY txn_id ORDER BY ingested_at)
"""
