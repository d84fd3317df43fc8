"""Small text helpers for previews, searches and literals."""

import json
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_ELLIPSIS = "..."


def shorten(text: Column, width: int = 50) -> Column:
    """Truncate text longer than `width` code points to exactly that width, including a trailing '...'."""
    truncated = F.concat(F.substring(text, 1, width - len(_ELLIPSIS)), F.lit(_ELLIPSIS))
    return F.when(F.length(text) > width, truncated).otherwise(text)


def search_form(text: Column) -> Column:
    """Normalize text for search by trimming spaces and lowercasing ASCII letters. Accents are preserved."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal of a nested type from Python lists and dicts. Spark constant-folds it during planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
