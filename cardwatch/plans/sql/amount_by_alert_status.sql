-- Mean amount, mean score and fraud rate of alerted versus other transactions.
SELECT alert_flag,
       COUNT(*) AS transactions,
       ROUND(AVG(Amount), 2) AS avg_amount,
       ROUND(AVG(fraud_probability), 6) AS avg_probability,
       ROUND(AVG(actual_fraud), 6) AS fraud_rate
FROM scored_transactions
GROUP BY alert_flag
