"""Split pipe-delimited text into records and fields.

Spark's CSV reader is unsuitable for the downloads: they are stored as column values, each has its own
header, and an empty field must remain distinguishable from a field missing from a short record.

A field that starts with a quote extends to the closing quote or the end of the text. It may contain pipes and
line breaks, and escapes a quote by doubling it. LF or CRLF terminates a record. Everything else is literal text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching takes linear time and constant stack space on text of any length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"?+'
_FIELD_PATTERN = f"(?:{_QUOTED_FIELD_PATTERN})?+[^|]*+"
# Matches literal text, a quoted section at the start of a field, a quote anywhere else, or a CR without an LF.
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^|\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# All Unicode whitespace characters; the highest is U+3000.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def has_records(text: Column) -> Column:
    """Return whether the text contains at least one non-empty line."""
    return text.rlike(r"[^\r\n]|\r(?!\n)")


def ends_inside_quotes(text: Column) -> Column:
    """Return whether the text ends inside a quoted field, assuming it starts at a record boundary."""
    return ~text.rlike(
        rf'\A(?:[^"]++|(?<![^|\n])"{_QUOTED_CONTENT_PATTERN}"|(?<=[^|\n])")*+\z'
    )


def first_record(text: Column) -> Column:
    """Extract the first record without scanning the rest of the text."""
    return F.regexp_extract(text, _RECORD_PATTERN, 0)


def first_records(text: Column, count: int) -> Column:
    """Extract the prefix containing the first `count` records without scanning the rest of the text."""
    return F.regexp_extract(
        text, rf"\A(?:(?:\r?\n)*+{_RECORD_PATTERN}){{0,{count}}}", 0
    )


def split_records(text: Column) -> Column:
    """Split text into an ordered array of records, skipping empty lines. Text without quotes is split by line."""
    lines = F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    return F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
    ).otherwise(lines)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. Most records have no quoted fields and use a plain split."""
    prefixed_record = F.concat(F.lit("|"), record)
    raw_fields = F.regexp_extract_all(
        prefixed_record, F.lit(rf"\|({_FIELD_PATTERN})"), 1
    )
    return F.when(
        prefixed_record.contains('|"'), F.transform(raw_fields, _unquote)
    ).otherwise(F.split(record, r"\|"))


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)


def clean_name(name: Column) -> Column:
    """Remove byte-order marks and surrounding whitespace from a header name."""
    return F.btrim(F.replace(name, F.lit(BYTE_ORDER_MARK)), F.lit(_WHITESPACE))


def last_index_of(names: Column, name: Column) -> Column:
    """Return the zero-based index of the last occurrence of `name`, or null if it is absent."""
    return F.size(names) - F.nullifzero(F.array_position(F.reverse(names), name)).cast(
        "int"
    )
