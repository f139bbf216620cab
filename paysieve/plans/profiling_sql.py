"""DuckDB SQL equivalents of the ``profiling`` jobs."""

from paysieve.plans.shared_sql import (
    CLEANED_CTE,
    HIGH_VALUE_CUTOFF,
    HISTORY_CTE,
    LATEST_DELIVERIES_CTE,
)
from paysieve.schema import TRANSACTION_COLUMNS

CLEAN_TRANSACTIONS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

DUPLICATE_AUDIT_SQL = f"""
WITH {HISTORY_CTE},
raw AS (SELECT transaction_id, count(*) AS raw_rows FROM card_transactions GROUP BY ALL)
SELECT transaction_id, raw_rows, count(*) AS distinct_rows, raw_rows - count(*) AS removed_rows,
       count(DISTINCT is_fraud) = 2 AS label_conflict
FROM raw JOIN history USING (transaction_id)
WHERE raw_rows > 1
GROUP BY transaction_id, raw_rows
"""

_COLUMN_PROFILE_TEMPLATE = """
SELECT '{0}' AS column_name, count(*) AS row_count, count(*) - count({0}) AS null_count,
       count(DISTINCT {0}) AS distinct_count,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({0}) AS n FROM history GROUP BY {0}))
           AS top_value_rows
FROM history
"""

COLUMN_PROFILE_SQL = f"WITH {HISTORY_CTE}" + "UNION ALL".join(
    _COLUMN_PROFILE_TEMPLATE.format(column) for column in TRANSACTION_COLUMNS
)

PROFILE_COUNTS_SQL = f"""
WITH {CLEANED_CTE}
SELECT 'fraud_count' AS chart, NULL::VARCHAR AS category, is_fraud, count(*) AS row_count
FROM cleaned GROUP BY is_fraud
UNION ALL
SELECT 'fraud_by_type', transaction_type, is_fraud, count(*)
FROM cleaned WHERE transaction_type IS NOT NULL GROUP BY transaction_type, is_fraud
UNION ALL
SELECT 'fraud_by_location', location, is_fraud, count(*)
FROM cleaned WHERE location IS NOT NULL GROUP BY location, is_fraud
UNION ALL
SELECT 'fraud_trend', year_month, 1, sum(is_fraud)::BIGINT
FROM cleaned WHERE year_month IS NOT NULL GROUP BY year_month
"""

AMOUNT_HISTOGRAM_SQL = f"""
WITH {HISTORY_CTE},
span AS (
    SELECT min(amount) - if(min(amount) = max(amount), 0.5, 0) AS lo,
           max(amount) + if(min(amount) = max(amount), 0.5, 0) AS hi
    FROM history HAVING count(amount) > 0
),
bins AS (
    SELECT bin::INT AS bin,
           lo + (bin - 1) * ((hi - lo) / 30) AS lower_edge,
           if(bin = 30, hi, lo + bin * ((hi - lo) / 30)) AS upper_edge
    FROM (SELECT lo, hi, unnest(range(1, 31)) AS bin FROM span)
)
SELECT bin, lower_edge, upper_edge, count(amount) AS row_count
FROM bins LEFT JOIN history ON amount >= lower_edge AND (amount < upper_edge OR bin = 30)
GROUP BY ALL
"""

AMOUNT_DENSITY_SQL = f"""
WITH {HISTORY_CTE},
shape AS (
    SELECT count(amount) AS n, min(amount) AS lo, max(amount) AS hi,
           stddev_samp(amount) * pow(count(amount), -0.2) AS h
    FROM history HAVING min(amount) < max(amount)
),
grid AS (
    SELECT *, lo + point * (hi - lo) / 199 AS x
    FROM (SELECT *, unnest(range(200)) AS point FROM shape)
),
estimated AS (
    SELECT *,
           (SELECT avg(exp(-0.5 * pow((x - amount) / h, 2))) FROM history) / (h * sqrt(2 * pi()))
               AS estimate
    FROM grid
)
SELECT point::INT AS point, x AS amount, if(estimate < 1e-15, 0, estimate) AS density,
       density * n * (hi - lo) / 30 AS scaled_count
FROM estimated
"""

AMOUNT_QUANTILES_SQL = f"""
WITH {HISTORY_CTE}
SELECT if(grouping(merchant_id) = 1, 'all', 'merchant') AS scope, merchant_id,
       count(amount) AS amount_count,
       quantile_cont(amount, 0.5) AS median_amount, quantile_cont(amount, 0.9) AS p90_amount
FROM history
GROUP BY ROLLUP (merchant_id)
HAVING count(amount) > 0 AND (grouping(merchant_id) = 1 OR merchant_id IS NOT NULL)
"""

FEED_DRIFT_SQL = f"""
WITH {HISTORY_CTE}, {LATEST_DELIVERIES_CTE},
sides AS (SELECT 0 AS is_new, * FROM history UNION ALL BY NAME SELECT 1 AS is_new, * FROM latest),
cells AS (
    SELECT is_new,
           unnest(['merchant_id', 'transaction_type', 'location', 'hour', 'high_value_flag'])
               AS feature,
           unnest([merchant_id::VARCHAR, transaction_type, location,
                   hour(transaction_date)::VARCHAR,
                   coalesce(amount >= {HIGH_VALUE_CUTOFF}, false)::VARCHAR]) AS cell
    FROM sides
),
counts AS (
    SELECT feature, cell, sum(1 - is_new) AS earlier, sum(is_new) AS later FROM cells GROUP BY ALL
)
SELECT feature,
       coalesce(sum(later) FILTER (cell IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(later) FILTER (cell IS NOT NULL AND earlier = 0), 0)::BIGINT AS unseen_rows,
       count(cell) FILTER (earlier = 0) AS unseen_values,
       sum(abs(earlier / (SELECT nullif(count(*), 0) FROM history)
               - later / (SELECT nullif(count(*), 0) FROM latest))) / 2 AS distance
FROM (VALUES ('merchant_id'), ('transaction_type'), ('location'), ('hour'), ('high_value_flag'))
    AS features(feature)
LEFT JOIN counts USING (feature)
GROUP BY feature
"""
