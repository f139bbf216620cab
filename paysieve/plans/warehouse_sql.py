"""DuckDB SQL equivalents of the ``warehouse`` jobs."""

from paysieve.plans.ingest_sql import VALIDATED_LINES_CTE
from paysieve.plans.shared_sql import FACT_COLUMNS, HISTORY_CTE, unpivot_dimensions

FACT_TRANSACTIONS_SQL = f"WITH {HISTORY_CTE} SELECT {FACT_COLUMNS} FROM history"

DIM_DATE_SQL = """
SELECT DISTINCT
       strftime(transaction_date, '%Y%m%d')::INT AS DateKey,
       strftime(transaction_date, '%Y-%m-%d') AS FullDate,
       day(transaction_date)::INT AS Day,
       month(transaction_date)::INT AS Month,
       year(transaction_date)::INT AS Year,
       dayname(transaction_date) AS DayOfWeek,
       (isodow(transaction_date) >= 6)::INT AS WeekendFlag
FROM card_transactions WHERE transaction_date IS NOT NULL
"""

DIM_MERCHANT_SQL = f"""
WITH {HISTORY_CTE}
SELECT merchant_id AS MerchantID, count(*) AS MerchantTransactionCount,
       avg(is_fraud) AS MerchantFraudRate
FROM history WHERE merchant_id IS NOT NULL GROUP BY merchant_id
"""

DIM_LOCATION_SQL = f"""
WITH {HISTORY_CTE}
SELECT location AS Location, avg(is_fraud) AS LocationFraudRate
FROM history WHERE location IS NOT NULL GROUP BY location
"""

DIM_TRANSACTION_TYPE_SQL = """
SELECT DISTINCT transaction_type AS TransactionType FROM card_transactions
"""

_FRAUD_BY = f"""
WITH {HISTORY_CTE}
SELECT {{0}} AS {{1}}, sum(is_fraud)::BIGINT AS FraudCount
FROM history WHERE {{0}} IS NOT NULL GROUP BY 1
"""

FRAUD_BY_MONTH_SQL = _FRAUD_BY.format(
    "strftime(transaction_date, '%Y-%m')", "YearMonth"
)
FRAUD_BY_MERCHANT_SQL = _FRAUD_BY.format("merchant_id", "MerchantID")
FRAUD_BY_LOCATION_SQL = _FRAUD_BY.format("location", "Location")
FRAUD_BY_TYPE_SQL = _FRAUD_BY.format("transaction_type", "TransactionType")

_FRAUDS = "coalesce(sum(FraudCount), 0)::BIGINT"

WAREHOUSE_TOTALS_SQL = f"""
SELECT 'Fact_Transactions' AS table_name, count(*) AS row_count,
       coalesce(sum(IsFraud), 0)::BIGINT AS fraud_total
FROM ({FACT_TRANSACTIONS_SQL})
UNION ALL SELECT 'Dim_Date', count(*), NULL FROM ({DIM_DATE_SQL})
UNION ALL SELECT 'Dim_Merchant', count(*), NULL FROM ({DIM_MERCHANT_SQL})
UNION ALL SELECT 'Dim_Location', count(*), NULL FROM ({DIM_LOCATION_SQL})
UNION ALL SELECT 'Dim_TransactionType', count(*), NULL FROM ({DIM_TRANSACTION_TYPE_SQL})
UNION ALL SELECT 'OLAP_Fraud_By_Date', count(*), {_FRAUDS} FROM ({FRAUD_BY_MONTH_SQL})
UNION ALL SELECT 'OLAP_Fraud_By_Merchant', count(*), {_FRAUDS} FROM ({FRAUD_BY_MERCHANT_SQL})
UNION ALL SELECT 'OLAP_Fraud_By_Location', count(*), {_FRAUDS} FROM ({FRAUD_BY_LOCATION_SQL})
UNION ALL SELECT 'OLAP_Fraud_By_TransactionType', count(*), {_FRAUDS} FROM ({FRAUD_BY_TYPE_SQL})
"""

EXPORT_FRAUD_SUMMARIES_SQL = f"""
WITH {VALIDATED_LINES_CTE},
payments AS (
    SELECT DISTINCT transaction_id, transaction_date, amount, merchant_id, transaction_type,
           location, is_fraud
    FROM judged WHERE reason IS NULL
)
SELECT dimension, dim_value, sum(is_fraud)::BIGINT AS fraud_count
FROM {unpivot_dimensions("payments")}
GROUP BY ALL
"""

STAR_JOIN_REPORT_SQL = f"""
SELECT Year, Month, WeekendFlag, Location, TransactionType,
       count(*) AS TransactionCount, sum(IsFraud)::BIGINT AS FraudCount,
       coalesce(sum(Amount), 0) AS TotalAmount, sum(MerchantFraudRate) AS ExpectedFrauds,
       LocationFraudRate
FROM ({FACT_TRANSACTIONS_SQL})
JOIN ({DIM_DATE_SQL}) USING (DateKey)
JOIN ({DIM_MERCHANT_SQL}) USING (MerchantID)
JOIN ({DIM_LOCATION_SQL}) USING (Location)
JOIN ({DIM_TRANSACTION_TYPE_SQL}) USING (TransactionType)
GROUP BY ALL
"""
