"""Common table expressions shared by the DuckDB queries."""

HISTORY_CTE = "history AS (SELECT DISTINCT * FROM card_transactions)"

HIGH_VALUE_CUTOFF = "(SELECT quantile_cont(amount, 0.9) FROM history)"

CLEANED_CTE = f"""{HISTORY_CTE},
cleaned AS (
    SELECT *,
           hour(transaction_date)::INT AS hour,
           day(transaction_date)::INT AS day,
           month(transaction_date)::INT AS month,
           (isodow(transaction_date) - 1)::INT AS day_of_week,
           coalesce(isodow(transaction_date) >= 6, false)::INT AS is_weekend,
           strftime(transaction_date, '%Y-%m') AS year_month,
           CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
           coalesce(amount >= {HIGH_VALUE_CUTOFF}, false)::INT AS high_value_transaction
    FROM history
)"""

SPLIT_CTE = f"""{CLEANED_CTE},
split AS (
    SELECT *,
           rank() OVER (PARTITION BY is_fraud ORDER BY md5('42:' || transaction_id))
               <= round(count(*) OVER (PARTITION BY is_fraud) / 5) AS is_test
    FROM cleaned
),
train AS (SELECT * FROM split WHERE NOT is_test)"""

LATEST_DELIVERIES_CTE = """latest AS (
    SELECT * FROM transaction_feed
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_at DESC, delivery_id DESC
    ) = 1
)"""

FACT_COLUMNS = """transaction_id AS TransactionID,
       strftime(transaction_date, '%Y%m%d')::INT AS DateKey,
       merchant_id AS MerchantID,
       location AS Location,
       transaction_type AS TransactionType,
       amount AS Amount,
       is_fraud AS IsFraud"""


def unpivot_dimensions(table: str) -> str:
    """Build a subquery that unpivots the four summary dimensions of ``table``, skipping nulls."""
    return f"""(
    SELECT * FROM (
        SELECT 'month' AS dimension, strftime(transaction_date, '%Y-%m') AS dim_value, *
        FROM {table}
        UNION ALL SELECT 'merchant', merchant_id::VARCHAR, * FROM {table}
        UNION ALL SELECT 'location', location, * FROM {table}
        UNION ALL SELECT 'type', transaction_type, * FROM {table}
    )
    WHERE dim_value IS NOT NULL
)"""
