"""Strict validation and parsing of single-line CSV records.

Spark's CSV reader silently repairs stray quotes, which shifts values into the wrong columns.
These expressions detect malformed lines so they can be quarantined instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)

# A fully quoted field with inner quotes doubled, or an unquoted field. Possessive quantifiers keep
# matching linear in the line length and avoid stack overflows.
_FIELD = r'(?:"[^"\r\n]*+(?:""[^"\r\n]*+)*+"|[^",\r\n]*+)'


def is_well_formed(line: Column) -> Column:
    """Check that a line is a non-empty sequence of comma-separated fields with no line breaks."""
    return line.isNotNull() & (line != "") & line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(is_well_formed(line), fields)


def field_value(field: Column) -> Column:
    """Unquote a raw field without trimming it. Return null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
