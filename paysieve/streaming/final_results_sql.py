"""DuckDB batch SQL for the expected output of the streaming jobs after all input is processed."""

from paysieve.plans.monitoring_sql import CONFUSION_COUNTS
from paysieve.plans.shared_sql import (
    FACT_COLUMNS,
    HISTORY_CTE,
    LATEST_DELIVERIES_CTE,
    unpivot_dimensions,
)

APPENDED_FACTS_SQL = f"""
SELECT {FACT_COLUMNS}
FROM (SELECT DISTINCT * EXCLUDE (delivery_id, received_at) FROM transaction_feed)
"""

LIVE_SUMMARIES_SQL = f"""
WITH {LATEST_DELIVERIES_CTE}
SELECT dimension, dim_value, count(*) AS transaction_count,
       count(*) FILTER (is_fraud = 1) AS fraud_count
FROM {unpivot_dimensions("latest")}
GROUP BY ALL
"""

HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', transaction_date) AS hour_start, location,
       count(DISTINCT transaction_id) AS transaction_count,
       count(DISTINCT transaction_id) FILTER (is_fraud = 1) AS fraud_count
FROM transaction_feed
WHERE received_at BETWEEN transaction_date AND transaction_date + INTERVAL 24 HOURS
  AND location IS NOT NULL
GROUP BY ALL
"""

DAILY_MODEL_METRICS_SQL = f"""
SELECT model_name, scored_at::DATE AS score_date, count(*) AS calls,
       count(*) - count(score) AS failed_calls, {CONFUSION_COUNTS}
FROM (SELECT DISTINCT *, 0.5 AS threshold FROM deployed_scores)
GROUP BY 1, 2
"""

RISK_FEATURES_SQL = f"""
WITH {HISTORY_CTE},
merchants AS (SELECT merchant_id, count(*) AS n, avg(is_fraud) AS rate FROM history GROUP BY ALL),
locations AS (SELECT location, avg(is_fraud) AS rate FROM history GROUP BY ALL)
SELECT delivery_id,
       hour(transaction_date)::INT AS hour,
       (isodow(transaction_date) - 1)::INT AS day_of_week,
       coalesce(isodow(transaction_date) >= 6, false)::INT AS is_weekend,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
       coalesce(merchants.n, 0) AS merchant_transaction_count,
       coalesce(merchants.rate, (SELECT avg(is_fraud) FROM history)) AS merchant_fraud_rate,
       coalesce(locations.rate, (SELECT avg(is_fraud) FROM history)) AS location_fraud_rate
FROM transaction_feed LEFT JOIN merchants USING (merchant_id) LEFT JOIN locations USING (location)
"""
