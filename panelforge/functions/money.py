"""Currency text.

Salary lists print amounts as `$1,234,500`, `1,234,500` or `1234500`, and also
carry junk such as `TBD`, `n/a`, `$1.2M` or free-text notes. An amount is
readable when, after deleting every `$` and `,` and stripping outer white
space, the rest is a plain decimal number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def currency_digits(c: Column | str) -> Column:
    """The amount text with `$` and `,` removed and outer white space stripped."""
    return F.regexp_replace(F.translate(_col(c), "$,", ""), _OUTER_SPACE, "")


def is_decimal_text(c: Column | str) -> Column:
    """True when the currency text reads as a decimal number, NULL for NULL."""
    return currency_digits(c).rlike(_DECIMAL)


def parse_amount(c: Column | str) -> Column:
    """Parsed amount as double; NULL for NULL or unreadable text."""
    digits = currency_digits(c)
    return F.when(digits.rlike(_DECIMAL), digits.try_cast("double"))
