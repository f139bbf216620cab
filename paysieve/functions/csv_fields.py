"""Strict CSV field parsing.

Spark's CSV reader repairs stray quotes, trims numbers and applies one header to all files. To
report which lines are malformed and why, the loader needs the exact formats defined here.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values treated as null, whether quoted or not.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null")

# Value formats. Possessive quantifiers keep matching linear and avoid stack overflow on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE = rf"{_FIELD}(?:,{_FIELD})*+"
_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
_ID = r"[0-9]++"
_INTEGER = r"-?[0-9]++"
_DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_LENIENT_TIME = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?"
_DATE_PARTS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{1,2})",
    "dd": "(?<day>[0-9]{1,2})",
}

# Candidates for per-file date format inference. Ties go to the earlier entry.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "MM-dd-yyyy",
    "dd-MM-yyyy",
)


def split_fields(line: Column) -> Column:
    """Split a line into fields, stripping outer quotes. Return null on stray or unclosed quotes."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        _full_match(line, _LINE), fields
    )


def unescape(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def parse_text(field: Column) -> Column:
    """Return the unescaped field value, or null if it is a null marker."""
    return F.when(~field.isin(*NULL_MARKERS), unescape(field))


def is_integer(text: Column) -> Column:
    return _full_match(text, _INTEGER)


def is_decimal(text: Column) -> Column:
    return _full_match(text, _DECIMAL)


def parse_id(text: Column) -> Column:
    """Parse ASCII digits as a bigint. Return null if invalid or out of range."""
    return F.when(_full_match(text, _ID), text.try_cast("bigint"))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal number as a double. Return null if invalid or out of range."""
    amount = F.when(is_decimal(text), text.try_cast("double"))
    overflows = (F.octet_length(text) > 300) & (F.abs(amount) == float("inf"))
    return F.when(~overflows, amount)


def parse_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` timestamp. Return null if invalid.

    Accepts a space or T as the separator and up to six fractional digits.
    """
    return F.when(
        _full_match(text, f"{_DATE}[ T]{_TIME}"), text.try_cast("timestamp_ntz")
    )


def parse_timestamp_with_format(text: Column, date_format: str) -> Column:
    """Parse a date in a format such as ``dd/MM/yyyy``, with optional time. Return null if invalid.

    Month, day and hour may be single digits. The time follows a space or T; seconds are optional.
    """
    parts = re.split(f"({'|'.join(_DATE_PARTS)})", date_format)
    if sorted(parts[1::2]) != sorted(_DATE_PARTS):
        raise ValueError(
            f"a date layout names yyyy, MM and dd once each, unlike {date_format!r}"
        )
    date_pattern = "".join(_DATE_PARTS.get(part) or re.escape(part) for part in parts)
    pattern = f"{date_pattern}(?<time>(?:[ T]{_LENIENT_TIME})?)"
    reordered = F.regexp_replace(
        text, rf"\A{pattern}\z", "${year}-${month}-${day}${time}"
    )
    return F.when(_full_match(text, pattern), reordered.try_cast("timestamp_ntz"))


def parse_label(text: Column) -> Column:
    return F.when(text == "0", 0).when(text == "1", 1)


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
