"""DuckDB SQL equivalents of the ``preparation`` jobs."""

from paysieve.plans.shared_sql import HIGH_VALUE_CUTOFF, HISTORY_CTE, SPLIT_CTE

_PAYMENT_COLUMNS = "transaction_id, transaction_date, amount, merchant_id, transaction_type, location, is_fraud"
_NUMERIC_FEATURES = (
    "amount",
    "merchant_id",
    "hour",
    "day",
    "month",
    "day_of_week",
    "is_weekend",
    "amount_log",
    "high_value_transaction",
    "merchant_transaction_count",
    "merchant_fraud_rate",
    "location_fraud_rate",
)

_ENCODED_CTE = f"""{SPLIT_CTE},
merchants AS (SELECT merchant_id, count(*) AS n, avg(is_fraud) AS rate FROM train GROUP BY ALL),
locations AS (SELECT location, avg(is_fraud) AS rate FROM train GROUP BY ALL),
encoded AS (
    SELECT split.*,
           coalesce(merchants.n, if(is_test, 0, NULL)) AS merchant_transaction_count,
           coalesce(merchants.rate, if(is_test, (SELECT avg(is_fraud) FROM train), NULL))
               AS merchant_fraud_rate,
           coalesce(locations.rate, if(is_test, (SELECT avg(is_fraud) FROM train), NULL))
               AS location_fraud_rate
    FROM split LEFT JOIN merchants USING (merchant_id) LEFT JOIN locations USING (location)
)"""

_NUMERIC_FEATURE_TEMPLATE = """
    SELECT {slot} AS slot, '{name}' AS name, any_value(fill) AS fill_value,
           avg(coalesce(x, fill)) AS mean_value, stddev_pop(coalesce(x, fill)) AS std_value
    FROM (SELECT {name}::DOUBLE AS x, median({name}::DOUBLE) OVER () AS fill FROM fitted)
"""

_CATEGORICAL_FEATURE_TEMPLATE = """
    SELECT {block} AS block, '{name}' AS name, {name} AS category,
           (row_number() OVER (ORDER BY {name}) - 1)::INT AS place,
           row_number() OVER (ORDER BY count(*) DESC, {name}) = 1 AS is_mode
    FROM fitted WHERE {name} IS NOT NULL GROUP BY {name}
"""


def _build_preprocessor_ctes(
    numeric_columns: tuple[str, ...], categorical_columns: tuple[str, ...]
) -> str:
    """Build the ``numbers`` and ``categories`` CTEs from the training rows in ``fitted``."""
    numeric_queries = (
        _NUMERIC_FEATURE_TEMPLATE.format(slot=slot, name=name)
        for slot, name in enumerate(numeric_columns)
    )
    categorical_queries = (
        _CATEGORICAL_FEATURE_TEMPLATE.format(block=block, name=name)
        for block, name in enumerate(categorical_columns)
    )
    return f"""numbers AS MATERIALIZED ({"UNION ALL".join(numeric_queries)}),
categories AS MATERIALIZED (
    SELECT *, ({len(numeric_columns) - 1} + row_number() OVER (ORDER BY block, place))::INT AS slot
    FROM ({"UNION ALL".join(categorical_queries)})
)"""


def _build_scale_expr(name: str) -> str:
    from_clause = f"FROM numbers WHERE name = '{name}'"
    return f"""(coalesce({name}, (SELECT fill_value {from_clause})) - (SELECT mean_value {from_clause}))
           / (SELECT if(std_value = 0, 1, std_value) {from_clause})"""


def _build_impute_expr(name: str) -> str:
    return f"coalesce({name}, (SELECT category FROM categories WHERE name = '{name}' AND is_mode))"


def _build_encode_expr(index_column: str, name: str) -> str:
    return f"""(SELECT {index_column} FROM categories
        WHERE name = '{name}' AND category = {_build_impute_expr(name)})"""


_FITTED_ON_SPLIT_CTE = f"""{_ENCODED_CTE},
fitted AS (SELECT * FROM encoded WHERE NOT is_test),
{_build_preprocessor_ctes(_NUMERIC_FEATURES, ("transaction_type", "location", "year_month"))}"""

STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT {_PAYMENT_COLUMNS}, is_test FROM split"

CLASS_WEIGHTS_SQL = f"""
WITH {SPLIT_CTE},
sizes AS (
    SELECT is_fraud, count(*) FILTER (NOT is_test) AS train_rows,
           count(*) FILTER (is_test) AS test_rows
    FROM split GROUP BY is_fraud
)
SELECT *,
       (SELECT count(*) FROM train) / nullif(2 * train_rows, 0) AS balanced_weight,
       if(is_fraud = 0, 1, (SELECT count(*) FROM train WHERE is_fraud = 0) / nullif(train_rows, 0))
           AS ratio_weight
FROM sizes
"""

SPLIT_AND_ENCODE_SQL = f"""
WITH {_ENCODED_CTE}
SELECT {_PAYMENT_COLUMNS}, is_test, merchant_transaction_count, merchant_fraud_rate, location_fraud_rate
FROM encoded
"""

OUT_OF_FOLD_RATES_SQL = f"""
WITH {SPLIT_CTE},
folded AS (
    SELECT {_PAYMENT_COLUMNS},
           if(is_test, -1, 5 * (rank() OVER (side ORDER BY md5('42:' || transaction_id)) - 1)
                           // count(*) OVER side)::INT AS fold
    FROM split WINDOW side AS (PARTITION BY is_test, is_fraud)
)
SELECT *,
       (SELECT avg(is_fraud) FROM folded
        WHERE merchant_id = own.merchant_id AND fold NOT IN (-1, own.fold)) AS merchant_fraud_rate,
       (SELECT avg(is_fraud) FROM folded
        WHERE location = own.location AND fold NOT IN (-1, own.fold)) AS location_fraud_rate
FROM folded AS own
"""

POINT_IN_TIME_RISK_SQL = f"""
WITH {HISTORY_CTE},
dated AS (
    SELECT *, if(year(transaction_date) > 2000, transaction_date::DATE, NULL) AS paid_on
    FROM history
),
known AS (
    SELECT merchant_id, later.paid_on, count(*) AS n, sum(is_fraud)::BIGINT AS frauds
    FROM (SELECT DISTINCT merchant_id, paid_on FROM dated) AS later JOIN dated USING (merchant_id)
    WHERE dated.paid_on <= later.paid_on - 7
    GROUP BY ALL
)
SELECT {_PAYMENT_COLUMNS}, coalesce(n, 0) AS known_transactions, coalesce(frauds, 0) AS known_frauds,
       frauds / n AS known_fraud_rate
FROM dated LEFT JOIN known USING (merchant_id, paid_on)
"""

KEY_PROFILES_SQL = f"""
WITH {SPLIT_CTE},
keyed AS (
    SELECT unnest(['merchant', 'location', 'type', 'all']) AS dimension,
           unnest([merchant_id::VARCHAR, location, transaction_type, 'all']) AS dim_value,
           is_fraud, amount
    FROM train
)
SELECT dimension, dim_value, count(*) AS transaction_count,
       count(*) / (SELECT count(*) FROM train) AS frequency,
       avg(is_fraud) AS fraud_rate, avg(amount) AS avg_amount
FROM keyed WHERE dim_value IS NOT NULL GROUP BY dimension, dim_value
"""

FEATURE_SLOTS_SQL = f"""
WITH {_FITTED_ON_SPLIT_CTE}
SELECT slot, 'num__' || name AS feature, fill_value, mean_value, std_value, NULL AS is_mode
FROM numbers
UNION ALL
SELECT slot, 'cat__' || name || '_' || category, NULL, NULL, NULL, is_mode FROM categories
"""

FEATURE_MATRIX_SQL = f"""
WITH {_FITTED_ON_SPLIT_CTE}
SELECT transaction_id, is_fraud, is_test,
       {", ".join(f"coalesce({_build_scale_expr(name)}, 0) AS num__{name}" for name in _NUMERIC_FEATURES)},
       {_build_encode_expr("slot", "transaction_type")} AS type_slot,
       {_build_encode_expr("slot", "location")} AS location_slot,
       {_build_encode_expr("slot", "year_month")} AS month_slot
FROM encoded
"""

BOOSTING_INPUTS_SQL = f"""
WITH {SPLIT_CTE},
numbered AS (SELECT *, epoch(date_trunc('second', transaction_date)) AS seconds FROM split)
SELECT transaction_id, is_fraud, is_test,
       coalesce(transaction_type, 'Missing') AS transaction_type,
       coalesce(location, 'Missing') AS location,
       coalesce(year_month, 'Missing') AS year_month,
       coalesce(amount, (SELECT median(amount) FROM train)) AS amount,
       coalesce(merchant_id, (SELECT median(merchant_id::DOUBLE) FROM train)) AS merchant_number,
       coalesce(seconds, (SELECT median(seconds) FROM numbered WHERE NOT is_test)) AS epoch_seconds,
       CASE WHEN is_test THEN NULL
            WHEN is_fraud = 0 THEN 1
            ELSE (SELECT sum(1 - is_fraud) / sum(is_fraud) FROM train)
       END AS weight
FROM numbered
"""

_PROFILE_TEMPLATE = """(
    SELECT {0}, count(*) AS n, avg(is_fraud) AS rate, avg(amount) AS mean FROM history GROUP BY ALL
)"""

_PROFILE_FEATURES_TEMPLATE = """coalesce({0}.n, 0) AS {1}_transaction_count,
       coalesce({0}.n / (SELECT count(*) FROM history), 0) AS {1}_transaction_frequency,
       coalesce({0}.rate, (SELECT avg(is_fraud) FROM history)) AS {1}_fraud_rate,
       coalesce({0}.mean, (SELECT avg(amount) FROM history)) AS {1}_avg_amount,
       amount - coalesce({0}.mean, (SELECT avg(amount) FROM history)) AS {1}_amount_deviation"""

BUNDLE_FEATURES_SQL = f"""
WITH {HISTORY_CTE}
SELECT delivery_id,
       (amount - (SELECT avg(amount) FROM history))
           / (SELECT coalesce(nullif(stddev_pop(amount), 0), 1) FROM history) AS normalized_amount,
       coalesce(amount >= {HIGH_VALUE_CUTOFF}, false)::INT AS high_value_flag,
       {_PROFILE_FEATURES_TEMPLATE.format("merchants", "merchant")},
       {_PROFILE_FEATURES_TEMPLATE.format("locations", "location")},
       coalesce(kinds.rate, (SELECT avg(is_fraud) FROM history)) AS transaction_type_fraud_rate
FROM transaction_feed
LEFT JOIN {_PROFILE_TEMPLATE.format("merchant_id")} AS merchants USING (merchant_id)
LEFT JOIN {_PROFILE_TEMPLATE.format("location")} AS locations USING (location)
LEFT JOIN {_PROFILE_TEMPLATE.format("transaction_type")} AS kinds USING (transaction_type)
"""

PREPROCESSED_FEED_SQL = f"""
WITH {HISTORY_CTE},
fitted AS (SELECT * FROM history),
{_build_preprocessor_ctes(("amount",), ("transaction_type", "location"))}
SELECT delivery_id,
       coalesce(amount, (SELECT fill_value FROM numbers)) AS amount_filled,
       {_build_scale_expr("amount")} AS amount_scaled,
       {_build_impute_expr("transaction_type")} AS type_filled,
       {_build_impute_expr("location")} AS location_filled,
       {_build_encode_expr("place", "transaction_type")} AS type_index,
       {_build_encode_expr("place", "location")} AS location_index
FROM transaction_feed
"""
