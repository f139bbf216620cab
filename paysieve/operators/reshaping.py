"""Reshaping helpers for computing several summaries in a single aggregation."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.session import create_small_dataframe


def melt_as_text(
    df: DataFrame,
    id_cols: list[str],
    values: Mapping[str, Column],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``values`` into one name/value row per entry, casting each value to string."""
    string_cols = (column.cast("string").alias(key) for key, column in values.items())
    return df.select(*id_cols, *string_cols).unpivot(
        id_cols, list(values), name_col, value_col
    )


def with_overall_scope(df: DataFrame, key: str, scope: str) -> DataFrame:
    """Emit each row under scope 'all' with a null key, and under ``scope`` if it has a key."""
    scoped = df.withColumn("scope", F.explode(F.lit(["all", scope])))
    is_overall = F.col("scope") == "all"
    return scoped.filter(is_overall | F.col(key).isNotNull()).withColumn(
        key, F.when(~is_overall, F.col(key))
    )


def union_tables(tables: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union tables with the same schema, tagging each row with its table's key in ``tag_col``."""
    tagged = (table.withColumn(tag_col, F.lit(key)) for key, table in tables.items())
    return reduce(DataFrame.unionByName, tagged)


def summarize_tables(
    tables: Mapping[str, DataFrame], sum_cols: Collection[str] = ()
) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``total`` for each table, including empty ones.

    ``total`` sums the table's first column that is in ``sum_cols``, and is null if there is none.
    """
    measures = {
        name: next((column for column in table.columns if column in sum_cols), None)
        for name, table in tables.items()
    }
    projections = {
        name: table.selectExpr(
            "1L AS row_count", f"bigint({measures[name] or 'NULL'}) AS total"
        )
        for name, table in tables.items()
    }
    unioned = union_tables(projections, "table_name")
    zero_rows = [
        (0, 0 if measure else None, name) for name, measure in measures.items()
    ]
    return (
        unioned.unionByName(
            create_small_dataframe(unioned.sparkSession, zero_rows, unioned.schema)
        )
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("row_count"), F.sum("total").alias("total"))
    )
