"""Strict field parsers for raw text files. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from maltmatch.functions.scores import is_finite

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
CSV_QUOTED_TEXT = r'(?:[^"]++|"")*+'
CSV_FIELD = rf'(?:"{CSV_QUOTED_TEXT}"|(?!")[^,]*+)'


def parse_decimal(text: Column) -> Column:
    """Parse a finite double. Stricter than a cast, which also accepts ``NaN`` and ``4d``."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & is_finite(number), number)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing surrounding spaces and leading zeros."""
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def parse_csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields, or return null if a quoted field is malformed.

    Unlike ``from_csv``, this preserves the field count and does not try to recover malformed
    fields. A quote inside an unquoted field is treated as a literal character.
    """
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({CSV_FIELD}),")
    )
    is_well_formed = record.rlike(rf"\A{CSV_FIELD}(?:,{CSV_FIELD})*+\z")
    fast_path = F.when(~record.contains('"'), F.split(record, ","))
    return fast_path.when(is_well_formed, F.transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
