"""DuckDB SQL equivalents of the ``ingest`` jobs."""

_SPLIT_LINES_CTE = r"""
required AS (
    SELECT ['TransactionID', 'TransactionDate', 'Amount', 'MerchantID', 'TransactionType',
            'Location', 'IsFraud'] AS required
),
split_lines AS (
    SELECT *,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN list_transform(
                    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                    lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f))
           END AS fields
    FROM export_lines
),
named AS (
    SELECT file_name, fields AS names, coalesce(fields, []) AS found,
           (SELECT required FROM required) AS required
    FROM split_lines WHERE is_header
),
headers AS (
    SELECT file_name, names,
           [r FOR r IN required IF NOT list_contains(found, r)] AS missing,
           [r FOR r IN required IF len([n FOR n IN found IF n = r]) > 1] AS repeated,
           list_distinct([n FOR n IN found IF NOT list_contains(required, n)]) AS extra
    FROM named
),
data_lines AS (
    SELECT file_name, line_no, line_text, names,
           len(missing) + len(repeated) = 0 AS header_ok,
           coalesce(len(fields) = len(names), false) AS well_shaped,
           [if(f IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, f) FOR f IN fields] AS texts
    FROM split_lines JOIN headers USING (file_name)
    WHERE NOT is_header AND line_text <> ''
)"""

VALIDATED_LINES_CTE = _SPLIT_LINES_CTE + r""",
picked AS (
    SELECT file_name, line_no, line_text, header_ok, well_shaped,
           texts[list_position(names, 'TransactionID')] AS id_text,
           texts[list_position(names, 'TransactionDate')] AS date_text,
           texts[list_position(names, 'Amount')] AS amount_text,
           texts[list_position(names, 'MerchantID')] AS merchant_text,
           texts[list_position(names, 'TransactionType')] AS transaction_type,
           texts[list_position(names, 'Location')] AS location,
           texts[list_position(names, 'IsFraud')] AS label_text
    FROM data_lines
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(id_text, '\d+')
                THEN try_cast(id_text AS BIGINT) END AS transaction_id,
           CASE WHEN date_text NOT LIKE '0000%' AND regexp_full_match(
                    date_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                THEN try_cast(date_text AS TIMESTAMP) END AS transaction_date,
           CASE WHEN regexp_full_match(amount_text, '-?\d+(\.\d+)?')
                     AND isfinite(try_cast(amount_text AS DOUBLE))
                THEN try_cast(amount_text AS DOUBLE) END AS amount,
           CASE WHEN regexp_full_match(merchant_text, '\d+')
                THEN try_cast(merchant_text AS BIGINT) END AS merchant_id,
           CASE label_text WHEN '0' THEN 0 WHEN '1' THEN 1 END AS is_fraud
    FROM picked
),
judged AS (
    SELECT *,
           CASE WHEN NOT header_ok THEN 'bad_header'
                WHEN NOT well_shaped THEN 'bad_shape'
                WHEN transaction_id IS NULL THEN 'bad_id'
                WHEN date_text IS NOT NULL AND transaction_date IS NULL THEN 'bad_date'
                WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'bad_amount'
                WHEN merchant_text IS NOT NULL AND merchant_id IS NULL THEN 'bad_merchant'
                WHEN is_fraud IS NULL THEN 'bad_label'
           END AS reason
    FROM typed
)"""

ACCEPTED_LINES_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no, transaction_id, transaction_date, amount, merchant_id,
       transaction_type, location, is_fraud
FROM judged WHERE reason IS NULL
"""

REJECTED_LINES_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no, line_text, reason FROM judged WHERE reason IS NOT NULL
"""

HEADER_CHECK_SQL = f"""
WITH {_SPLIT_LINES_CTE}
SELECT file_name,
       len(missing) + len(repeated) = 0 AS header_ok,
       coalesce(array_to_string(list_sort(missing), '|'), '') AS missing_columns,
       coalesce(array_to_string(list_sort(repeated), '|'), '') AS repeated_columns,
       coalesce(array_to_string(list_sort(extra), '|'), '') AS extra_columns,
       (SELECT count(*) FROM data_lines d WHERE d.file_name = headers.file_name) AS data_lines
FROM headers
"""

COLUMN_TYPES_SQL = rf"""
WITH {_SPLIT_LINES_CTE},
file_columns AS (
    SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name
    FROM headers
),
cells AS (
    SELECT file_name, line_no, generate_subscripts(texts, 1) AS column_no, unnest(texts) AS cell
    FROM data_lines WHERE well_shaped
),
inferred AS (
    SELECT file_name, column_no, column_name,
           count(line_no) - count(cell) AS null_count,
           CASE WHEN count(*) = count(*) FILTER (regexp_full_match(cell, '-?\d+')) THEN 'integer'
                WHEN count(cell) = count(*) FILTER (regexp_full_match(cell, '-?\d+(\.\d+)?'))
                THEN 'float'
                ELSE 'text'
           END AS inferred_type
    FROM file_columns LEFT JOIN cells USING (file_name, column_no)
    GROUP BY file_name, column_no, column_name
)
SELECT *,
       CASE WHEN column_name IN ('TransactionID', 'TransactionDate', 'IsFraud') THEN NULL
            WHEN inferred_type = 'text' THEN 'categorical'
            ELSE 'numeric'
       END AS feature_role
FROM inferred
"""
