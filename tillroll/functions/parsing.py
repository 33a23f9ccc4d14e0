"""Column expressions that parse raw CSV text the way the feed reader does.

A field parses only if the whole text is a value of its type: ``oops``,
``2.0`` or `` 8`` are not integers, ``n/a`` is not a double. Doubles accept
``NaN`` and infinities, and surrounding blanks, as the CSV reader does.
Unparsable and empty fields become NULL; range overflow becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A comma not inside double quotes (an even number of quotes follows it).
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DOUBLE_TEXT = (
    r"^\s*[+-]?(NaN|Inf|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
)


def split_fields(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes; trailing empty fields kept."""
    return F.split(line, FIELD_SEPARATOR, -1)


def unquote(field: Column) -> Column:
    """Remove one pair of double quotes around a whole field."""
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def parse_long(field: Column) -> Column:
    """A 64-bit integer, or NULL when the text is not wholly one or out of range."""
    return F.when(field.rlike(INTEGER_TEXT), field.try_cast("bigint"))


def parse_int(field: Column) -> Column:
    """A 32-bit integer, or NULL when the text is not wholly one or out of range."""
    as_long = parse_long(field)
    in_range = as_long.between(-(2**31), 2**31 - 1)
    return F.when(in_range, as_long.cast("int"))


def parse_double(field: Column) -> Column:
    """A double (``NaN`` and infinities included), or NULL when the text is not one."""
    clean = F.trim(field)
    special = (
        F.when(clean.rlike(r"^[+]?Inf(inity)?$"), F.lit(float("inf")))
        .when(clean.rlike(r"^-Inf(inity)?$"), F.lit(float("-inf")))
        .when(clean.rlike(r"^[+-]?NaN$"), F.lit(float("nan")))
    )
    return F.when(field.rlike(DOUBLE_TEXT), F.coalesce(special, clean.try_cast("double")))


def is_bad_long(field: Column) -> Column:
    """True for a non-empty field that is not a 64-bit integer."""
    return (field != "") & parse_long(field).isNull()


def is_bad_int(field: Column) -> Column:
    """True for a non-empty field that is not a 32-bit integer."""
    return (field != "") & parse_int(field).isNull()


def is_bad_double(field: Column) -> Column:
    """True for a non-empty field that is not a double (``NaN`` is valid)."""
    return (field != "") & parse_double(field).isNull()
