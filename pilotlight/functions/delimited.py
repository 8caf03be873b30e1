"""Parsing of delimited text with optionally double-quoted fields."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def split_fields(text: Column, separator: str, padded: bool = False) -> Column:
    """Split a line into raw fields, preserving quotes and ignoring separators inside them.

    If ``padded`` is true, spaces are allowed between a separator and the quotes.
    """
    escaped_sep = re.escape(separator)
    quoted_pattern = (
        f" *+{_QUOTED_FIELD_PATTERN} *+" if padded else _QUOTED_FIELD_PATTERN
    )
    field_pattern = (
        rf"{escaped_sep}({quoted_pattern}(?={escaped_sep}|\z)|[^{escaped_sep}]*+)"
    )
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(separator), text), F.lit(field_pattern), 1
    )
    return F.when(text.contains('"'), quote_aware_split).otherwise(
        F.split(text, escaped_sep)
    )


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape the doubled quotes inside them."""
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def strip_quotes(text: Column) -> Column:
    """Remove all double quotes, anywhere in the string."""
    return F.replace(text, F.lit('"'))
