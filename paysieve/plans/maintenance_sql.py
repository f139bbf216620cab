"""DuckDB SQL equivalents of the ``maintenance`` jobs, implemented as full rebuilds."""

from paysieve.plans.shared_sql import FACT_COLUMNS, HISTORY_CTE, LATEST_DELIVERIES_CTE

_MERGED_CTE = f"""{HISTORY_CTE}, {LATEST_DELIVERIES_CTE},
merged AS (
    SELECT * FROM latest
    UNION ALL BY NAME
    SELECT * FROM history ANTI JOIN latest USING (transaction_id)
)"""

MERGED_FACTS_SQL = (
    f"WITH {_MERGED_CTE} SELECT {FACT_COLUMNS}, delivery_id AS DeliveryID FROM merged"
)

REFRESHED_MERCHANTS_SQL = f"""
WITH {_MERGED_CTE}
SELECT merchant_id AS MerchantID, count(*) AS MerchantTransactionCount,
       avg(is_fraud) AS MerchantFraudRate
FROM merged WHERE merchant_id IS NOT NULL GROUP BY merchant_id
"""

RESTATED_MONTHS_SQL = f"""
WITH {_MERGED_CTE},
sides AS (
    SELECT false AS later, * FROM history UNION ALL BY NAME SELECT true AS later, * FROM merged
)
SELECT strftime(transaction_date, '%Y-%m') AS YearMonth,
       count(*) FILTER (NOT later) AS TransactionsBefore,
       count(*) FILTER (later) AS TransactionsAfter,
       count(*) FILTER (NOT later AND is_fraud = 1) AS FraudCountBefore,
       count(*) FILTER (later AND is_fraud = 1) AS FraudCountAfter,
       bool_or(transaction_id IN (SELECT transaction_id FROM latest)) AS Restated
FROM sides WHERE transaction_date IS NOT NULL GROUP BY 1
"""
