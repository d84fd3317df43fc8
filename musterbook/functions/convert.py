"""Parse string fields into typed values.

Spark's casts are more lenient than the file format allows ('yes' as a boolean, a bare date as a timestamp),
so each conversion validates the format first. Malformed input yields null and never raises an error.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.schema import Field

# Source formats for integers, dates (day first, time of day ignored) and timestamps. Year 0 is invalid.
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_DATE_PATTERN = r"(?s)\A(\d\d?)\.(\d\d?)\.(?!0000)(\d{4})(?: .*)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign and optional surrounding whitespace."""
    # Fast path: most line numbers are a single digit, which is much cheaper to check without the regex.
    is_single_digit = (F.octet_length(text) == 1) & text.between("0", "9")
    return F.when(is_single_digit | text.rlike(_INTEGER_PATTERN), text).try_cast("int")


def to_boolean(text: Column) -> Column:
    """Return true for 'true' (case-insensitive), null for null or empty input, and false otherwise."""
    return F.when(text != "", text.rlike(r"(?i)\Atrue\z"))


def to_date(text: Column) -> Column:
    """Parse a day.month.year date, ignoring anything after the first space."""
    return F.when(
        text.rlike(_DATE_PATTERN), F.regexp_replace(text, _DATE_PATTERN, "$3-$2-$1")
    ).try_cast("date")


def to_timestamp(text: Column) -> Column:
    """Parse year-month-day hour:minute:second as `timestamp_ntz`, independent of the session time zone."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")


CONVERTERS = {
    "int": to_int,
    "boolean": to_boolean,
    "date": to_date,
    "timestamp_ntz": to_timestamp,
}


def replace_empty_string(text: Column, replacement: str | None) -> Column:
    """Replace empty strings, leaving nulls and whitespace-only strings unchanged."""
    return F.when(text == "", replacement).otherwise(text)


def convert_fields(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Cast string columns to their declared types and replace empty strings with their declared defaults."""
    conversions = {}
    for field in fields:
        if field.type in CONVERTERS:
            conversions[field.name] = CONVERTERS[field.type](F.col(field.name))
        elif field.is_converted:
            conversions[field.name] = replace_empty_string(
                F.col(field.name), field.if_blank
            )
    return df.withColumns(conversions) if conversions else df
