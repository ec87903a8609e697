"""Unicode decimal digits, for reading numbers written in any script.

The table is built from the Unicode database rather than typed out: every character
of general category Nd maps to its decimal value.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_digits() -> tuple[str, str]:
    chars, values = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            chars.append(ch)
            values.append(str(unicodedata.decimal(ch)))
    return "".join(chars), "".join(values)


NON_ASCII_DIGITS, ASCII_VALUES = _decimal_digits()


def ascii_digits(text: Column) -> Column:
    """Replace every non-ASCII decimal digit by its ASCII digit."""
    return F.translate(text, NON_ASCII_DIGITS, ASCII_VALUES)
