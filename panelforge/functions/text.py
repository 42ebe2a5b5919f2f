"""Name handling.

Printed names are the only identity in the sources. They carry rank prefixes,
`*`/`#` markers and stray white space, and differ in case and accents between
sources. These expressions normalise them without leaving the JVM, except for
accent folding, which needs Unicode decomposition and runs as an Arrow-batched
pandas UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode-aware white space at either end; Java's (?U) makes \s cover tabs,
# no-break spaces and the other Unicode space characters.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# Leading decimal digits of any script, as printed rank prefixes.
_LEADING_DIGITS = r"(?U)^\d+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(c: Column | str) -> Column:
    """Delete every `*` and `#`, then strip white space at both ends.

    Case and accents are kept and NULL stays NULL.
    """
    return F.regexp_replace(F.translate(_col(c), "*#", ""), _OUTER_SPACE, "")


def strip_rank_prefix(c: Column | str) -> Column:
    """Remove leading digits (any script), then clean the name as `clean_name`."""
    return clean_name(F.regexp_replace(_col(c), _LEADING_DIGITS, ""))


def repair_decoding(c: Column | str) -> Column:
    """The text that UTF-8 bytes spell where they were read as Latin-1 (`JosÃ©` gives
    `José`); NULL for any text that is not such a misreading. Repairs one misreading."""
    text = _col(c)
    latin = text.rlike(r"^[\x00-\xFF]*[\x80-\xFF][\x00-\xFF]*\z")
    spelt = F.encode(text, "ISO-8859-1").cast("string")
    return F.when(latin, F.when(F.is_valid_utf8(spelt), spelt))


def match_key(c: Column | str) -> Column:
    """Case-insensitive join key of a cleaned name; accents are not folded."""
    return F.lower(_col(c))


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(StringType())
def _fold_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold, na_action="ignore")


def fold_accents(c: Column | str) -> Column:
    """Canonical decomposition with combining marks removed (`Núñez` -> `Nunez`).

    Mis-decoded text is not repaired. Runs as a vectorised pandas UDF because
    Spark SQL has no Unicode normalisation function.
    """
    return _fold_udf(_col(c))
