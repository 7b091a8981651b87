"""Strict parsing of CSV lines and field values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear in the length of the line.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optional minus and ASCII digits as ``data_type``; null if invalid or on overflow."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))


def parse_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields; null if a quote is misplaced or unclosed.

    Spark's CSV parser silently repairs invalid quoting, so it cannot be used to detect
    malformed lines.
    """
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        transform(quoted_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
