"""DuckDB reference SQL for the ``batch_run`` jobs."""

from paysieve.plans.preparation_sql import FEATURE_SLOTS_SQL
from paysieve.plans.profiling_sql import AMOUNT_HISTOGRAM_SQL, PROFILE_COUNTS_SQL
from paysieve.plans.shared_sql import HISTORY_CTE
from paysieve.plans.warehouse_sql import WAREHOUSE_TOTALS_SQL

RUN_SUMMARY_SQL = f"""
WITH {HISTORY_CTE}
SELECT count(*) AS row_count, 16 AS column_count, count(*) FILTER (is_fraud = 0) AS legit_count,
       count(*) FILTER (is_fraud = 1) AS fraud_count
FROM history
"""

OUTPUT_SIZES_SQL = f"""
SELECT table_name AS output_name, row_count FROM ({WAREHOUSE_TOTALS_SQL})
UNION ALL SELECT 'profile_counts', count(*) FROM ({PROFILE_COUNTS_SQL})
UNION ALL SELECT 'amount_histogram', count(*) FROM ({AMOUNT_HISTOGRAM_SQL})
UNION ALL SELECT 'model_metrics', 3
UNION ALL SELECT 'random_forest_feature_importance', count(*) FROM ({FEATURE_SLOTS_SQL})
UNION ALL SELECT 'summary', 1
"""
