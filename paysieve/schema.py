"""Input table schemas and helpers for conforming a DataFrame to a schema by column name."""

from __future__ import annotations

import re
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from paysieve.errors import MissingColumnsError


def _build_struct(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_PAYMENT_TYPES = {
    "transaction_id": LongType(),
    "transaction_date": TimestampNTZType(),
    "amount": DoubleType(),
    "merchant_id": LongType(),
    "transaction_type": StringType(),
    "location": StringType(),
    "is_fraud": IntegerType(),
}

TRANSACTION_COLUMNS = tuple(_PAYMENT_TYPES)
TRANSACTIONS = _build_struct(**_PAYMENT_TYPES)
FEED = _build_struct(
    delivery_id=LongType(), received_at=TimestampNTZType(), **_PAYMENT_TYPES
)
SCORE_LOG = _build_struct(
    score_id=LongType(),
    transaction_id=LongType(),
    model_name=StringType(),
    scored_at=TimestampNTZType(),
    score=DoubleType(),
    is_fraud=IntegerType(),
)
EXPORT_LINES = _build_struct(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
FACTS = _build_struct(
    TransactionID=LongType(),
    DateKey=IntegerType(),
    MerchantID=LongType(),
    Location=StringType(),
    TransactionType=StringType(),
    Amount=DoubleType(),
    IsFraud=IntegerType(),
)

# Maps transaction columns to their names in CSV exports and the warehouse.
EXPORT_NAMES = {
    "transaction_id": "TransactionID",
    "transaction_date": "TransactionDate",
    "amount": "Amount",
    "merchant_id": "MerchantID",
    "transaction_type": "TransactionType",
    "location": "Location",
    "is_fraud": "IsFraud",
}
EXTRA_PREFIX = "extra_"


def as_struct(schema: StructType | str) -> StructType:
    """Return a nullable schema from a StructType or DDL string like ``id bigint, name string``."""
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )


def conform(df: DataFrame, schema: StructType, keep_extra: bool = False) -> DataFrame:
    """Select the columns of ``schema`` by name and cast them; NaN becomes null.

    Transaction columns are also matched by their export names. Extra columns are dropped unless
    ``keep_extra`` is set, in which case they are renamed with ``extra_column_name`` and appended.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    source_names = {
        name: name if name in source_types else EXPORT_NAMES.get(name)
        for name in schema.names
    }
    missing_columns = [
        name
        for name, source_name in source_names.items()
        if source_name not in source_types
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"missing required column(s) {', '.join(missing_columns)}; found {', '.join(source_types)}"
        )

    def conform_column(name: str, target_type: DataType) -> Column | str:
        source_name = source_names[name]
        if target_type == DoubleType():
            return F.nanvl(df[source_name].cast(target_type), F.lit(None)).alias(name)
        if (source_name, source_types[source_name]) == (name, target_type):
            return name
        return df[source_name].cast(target_type).alias(name)

    def normalize_extra_column(name: str) -> Column:
        column = F.col(f"`{name.replace('`', '``')}`")
        is_float = isinstance(source_types[name], (FloatType, DoubleType))
        return (F.nanvl(column, F.lit(None)) if is_float else column).alias(
            extra_column_name(name)
        )

    extra_columns = [
        normalize_extra_column(name)
        for name in source_types
        if keep_extra and name not in source_names.values()
    ]
    return df.select(
        *(conform_column(field.name, field.dataType) for field in schema),
        *extra_columns,
    )


def extra_column_name(name: str) -> str:
    """Return a sanitized name for an extra source column, with a checksum to avoid collisions."""
    return f"{EXTRA_PREFIX}{re.sub('[^A-Za-z0-9]', '_', name)}_{zlib.crc32(name.encode()):08x}"


def split_columns_by_type(df: DataFrame) -> tuple[list[str], list[str]]:
    """Return the numeric column names and the string column names, ignoring other types."""
    return tuple(
        [field.name for field in df.schema if isinstance(field.dataType, base_type)]
        for base_type in (NumericType, StringType)
    )
