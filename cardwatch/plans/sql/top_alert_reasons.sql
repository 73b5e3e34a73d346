-- The ten alert reasons with the most alerts.
SELECT alert_reason,
       COUNT(*) AS alerts,
       CAST(SUM(actual_fraud) AS BIGINT) AS actual_frauds,
       ROUND(AVG(actual_fraud), 6) AS fraud_rate
FROM scored_transactions
WHERE alert_flag = 1
GROUP BY alert_reason
ORDER BY alerts DESC, alert_reason
LIMIT 10
