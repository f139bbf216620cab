"""DuckDB SQL equivalents of the ``reports`` jobs."""

from paysieve.plans.shared_sql import CLEANED_CTE

_COUNT_AGGREGATES = (
    "count(*) AS transaction_count, sum(is_fraud)::BIGINT AS fraud_count"
)

FRAUD_CUBE_SQL = f"""
WITH {CLEANED_CTE}
SELECT year_month, location, transaction_type, {_COUNT_AGGREGATES}, avg(is_fraud) AS fraud_rate
FROM cleaned
GROUP BY CUBE (year_month, location, transaction_type)
HAVING count(*) > 0
   AND (grouping(year_month) = 1 OR year_month IS NOT NULL)
   AND (grouping(location) = 1 OR location IS NOT NULL)
   AND (grouping(transaction_type) = 1 OR transaction_type IS NOT NULL)
"""

TOP_FRAUD_MERCHANTS_SQL = f"""
WITH {CLEANED_CTE},
monthly AS (
    SELECT year_month, merchant_id, {_COUNT_AGGREGATES}
    FROM cleaned WHERE year_month IS NOT NULL AND merchant_id IS NOT NULL GROUP BY ALL
)
SELECT year_month,
       row_number() OVER (PARTITION BY year_month ORDER BY fraud_count DESC, merchant_id)::INT
           AS merchant_rank,
       merchant_id, transaction_count, fraud_count,
       fraud_count / sum(fraud_count) OVER (PARTITION BY year_month) AS fraud_share
FROM monthly WHERE fraud_count > 0
QUALIFY merchant_rank <= 15
"""

DAILY_FRAUD_TREND_SQL = f"""
WITH {CLEANED_CTE},
daily AS (
    SELECT location, transaction_date::DATE AS transaction_day, {_COUNT_AGGREGATES}
    FROM cleaned WHERE transaction_date IS NOT NULL AND location IS NOT NULL GROUP BY ALL
)
SELECT *, sum(fraud_count) OVER week / sum(transaction_count) OVER week AS fraud_rate_7d
FROM daily
WINDOW week AS (
    PARTITION BY location ORDER BY transaction_day
    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
)
"""

FRAUD_BY_WEEKDAY_HOUR_SQL = f"""
WITH {CLEANED_CTE}
SELECT day_of_week, hour, is_weekend, {_COUNT_AGGREGATES}, avg(is_fraud) AS fraud_rate
FROM cleaned WHERE transaction_date IS NOT NULL GROUP BY ALL
"""

HIGH_VALUE_FRAUD_SQL = f"""
WITH {CLEANED_CTE}
SELECT location, transaction_type, high_value_transaction, {_COUNT_AGGREGATES}, avg(is_fraud) AS fraud_rate,
       coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS fraud_amount
FROM cleaned WHERE location IS NOT NULL AND transaction_type IS NOT NULL GROUP BY ALL
"""
