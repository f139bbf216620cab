"""Data quality audits for source data and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators import star_schema
from paysieve.operators.reshaping import melt_as_text, union_tables
from paysieve.plans.warehouse import build_warehouse
from paysieve.schema import FACTS
from paysieve.sources.csv_tables import read_csv
from paysieve.sources.publishing import find_published_folder
from paysieve.sources.tables import read_history
from paysieve.workspace import checkpoint, resolve_output_folder

__all__ = ["category_spelling_audit", "warehouse_integrity_check"]


def warehouse_integrity_check(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile each published dimension and summary against the published fact table.

    Use it to validate a copy that was transferred or edited. ``missing_rows`` counts expected rows
    that are absent; ``unexpected_rows`` counts extra rows. A row with a wrong value counts in both.
    ``warehouse_dir`` holds the nine CSV tables; without it, a new warehouse is built and checked.
    """
    folder = warehouse_dir
    if not folder:
        output_dir = resolve_output_folder(spark, None, "output")
        build_warehouse(spark, data_dir, output_dir)
        folder = find_published_folder(spark, output_dir, "build_warehouse")

    fact = read_csv(spark, folder, star_schema.FACT_TABLE, FACTS)
    differences = {
        name: _count_differences(
            expected, read_csv(spark, folder, name, expected.schema)
        )
        for name, expected in star_schema.build_warehouse_tables(fact).items()
        if name != star_schema.FACT_TABLE
    }
    return union_tables(differences, "table_name").select(
        "table_name", "row_count", "missing_rows", "unexpected_rows"
    )


def _count_differences(expected: DataFrame, actual: DataFrame) -> DataFrame:
    side, count_diff = F.col("side"), F.col("surplus")
    counts = (
        union_tables({-1: expected, 1: actual}, "side")
        .groupBy(expected.columns)
        .agg(F.count_if(side == 1).alias("found"), F.sum(side).alias("surplus"))
    )
    totals = {
        "row_count": F.col("found"),
        "missing_rows": F.when(count_diff < 0, -count_diff),
        "unexpected_rows": F.when(count_diff > 0, count_diff),
    }
    return counts.agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in totals.items())
    )


def category_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations and types that look like spelling variants of a more frequent value.

    Strings are compared exactly everywhere else, so each variant gets its own dimension row and
    feature slot. This audit ignores differences in case, accents, Unicode normalization form,
    whitespace, hyphens and underscores. Counts are based on raw rows.
    """
    columns = {name: F.col(name) for name in ("location", "transaction_type")}
    spelling = F.col("spelling")
    normalized = F.trim(F.regexp_replace(spelling, r"[\s\p{Z}_-]+", " "))
    spellings = checkpoint(
        melt_as_text(
            read_history(spark, data_dir), [], columns, "column_name", "spelling"
        )
        .filter(spelling.isNotNull())
        .groupBy("column_name", spelling)
        .agg(F.count("*").alias("row_count"))
        .withColumn("words", F.collate(normalized, "UNICODE_CI_AI"))
    )

    join_keys = ["column_name", "words"]
    most_frequent = spellings.groupBy(join_keys).agg(
        F.min_by(spelling, F.struct(-F.col("row_count"), spelling)).alias(
            "usual_spelling"
        ),
        F.max("row_count").alias("usual_row_count"),
    )
    # Use a plain Spark join: it is collation-aware, and each side has at most one row per spelling.
    return (
        spellings.join(most_frequent, join_keys)
        .filter(spelling != F.col("usual_spelling"))
        .select(
            "column_name", spelling, "row_count", "usual_spelling", "usual_row_count"
        )
    )
