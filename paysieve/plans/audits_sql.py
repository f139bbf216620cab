"""DuckDB reference SQL for the ``audits`` jobs."""

from paysieve.plans.warehouse_sql import WAREHOUSE_TOTALS_SQL

INTACT_WAREHOUSE_SQL = f"""
SELECT table_name, row_count, 0::BIGINT AS missing_rows, 0::BIGINT AS unexpected_rows
FROM ({WAREHOUSE_TOTALS_SQL}) WHERE table_name <> 'Fact_Transactions'
"""
