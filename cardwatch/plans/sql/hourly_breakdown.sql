-- Transactions, alerts and fraud per hour of day; the unknown hour is its own group.
SELECT hour_proxy,
       COUNT(*) AS transactions,
       CAST(SUM(alert_flag) AS BIGINT) AS alerts,
       CAST(SUM(actual_fraud) AS BIGINT) AS actual_frauds,
       ROUND(AVG(actual_fraud), 6) AS fraud_rate
FROM scored_transactions
GROUP BY hour_proxy
ORDER BY hour_proxy
