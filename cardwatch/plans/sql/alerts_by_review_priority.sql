-- Alerts, frauds and fraud rate per review priority, most alerts first.
SELECT review_priority,
       COUNT(*) AS transactions,
       CAST(SUM(actual_fraud) AS BIGINT) AS actual_frauds,
       ROUND(AVG(actual_fraud), 6) AS fraud_rate
FROM scored_transactions
WHERE alert_flag = 1
GROUP BY review_priority
ORDER BY transactions DESC, review_priority
