"""Column helpers for bed numbers and wire formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leading_int(text: Column) -> Column:
    """The bed's number: after leading white space, an optional sign and ASCII digits.

    NULL when there are no digits (or the digits overflow 64 bits).
    """
    digits = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal, quotes included, with standard escaping."""
    # to_json(array(x)) is '["..."]'; drop the first and the last character.
    arr = F.to_json(F.array(text))
    return arr.substr(F.lit(2), F.length(arr) - F.lit(2))


def ascii_json_string(text: Column) -> Column:
    """As ``json_string``, with other than ASCII characters as escapes of their UTF-16 units."""
    literal = json_string(text)
    units = F.regexp_extract_all(F.lower(F.hex(F.encode(literal, "UTF-16BE"))), F.lit("(....)"))
    plain = lambda unit: F.char(F.conv(unit, 16, 10).cast("int"))
    escaped = F.transform(units, lambda unit: F.when(unit < "0080", plain(unit)).otherwise(F.concat(F.lit("\\u"), unit)))
    return F.when(literal.rlike(r"^[\x00-\x7F]*\z"), literal).otherwise(F.array_join(escaped, ""))


def line_protocol_tag(text: Column) -> Column:
    """Escape a tag value for the point-store line protocol: comma, '=' and space."""
    return F.regexp_replace(text, r"([,= ])", r"\\$1")


def exposition_label(text: Column) -> Column:
    """Escape a label value for the metrics text format: backslash, quote, newline."""
    escaped = F.regexp_replace(text, r"\\", r"\\\\")
    escaped = F.regexp_replace(escaped, '"', '\\\\"')
    return F.regexp_replace(escaped, "\n", r"\\n")
