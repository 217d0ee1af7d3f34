"""Text expressions: white space, province matching, Unicode forms, keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from enerlake.operators.joins import left_join_labels

# Unicode white space (Java's \s under the UNICODE_CHARACTER_CLASS flag).
_LEAD_TRAIL_WS = r"(?U)^\s+|\s+$"
# The same white space in RE2 syntax, for SQL statements run by other engines.
SQL_WS = r"[\s\x{0B}\x{85}\p{Z}]"
SQL_OUTER_WS = f"^{SQL_WS}+|{SQL_WS}+$"


def strip_ws(col: Column) -> Column:
    """Remove outer white space of any kind (``trim`` removes blanks only)."""
    return F.regexp_replace(col, _LEAD_TRAIL_WS, "")


def has_outer_ws(col: Column) -> Column:
    return col.rlike(r"(?U)^\s|\s$")


def is_blank(col: Column) -> Column:
    """Null, empty or only white space."""
    return col.isNull() | (strip_ws(col) == "")


def contains_ignore_case(col: Column, needle: str) -> Column:
    """Substring test ignoring case; a null input is false (rows drop)."""
    return F.coalesce(F.lower(col).contains(needle.lower()), F.lit(False))


def business_key(*cols: Column) -> Column:
    """Key parts as text joined with no separator, outer white space removed.

    ``concat`` propagates nulls, so a key with a missing part is null.
    """
    return strip_ws(F.concat(*[c.cast("string") for c in cols]))


def none_if_null(col: Column) -> Column:
    """Text of a value, or ``None`` when it is missing (identity strings)."""
    return F.coalesce(col.cast("string"), F.lit("None"))


@pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


@pandas_udf(StringType())
def _nfc_strip(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip())


@pandas_udf(StringType())
def _nfc_strip_lower(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


_FORMS = {"nfc": _nfc, "nfc_strip": _nfc_strip, "nfc_strip_lower": _nfc_strip_lower}


def with_normalized_text(df: DataFrame, col: str, out: str, form: str = "nfc_strip") -> DataFrame:
    """Add ``out``, the Unicode-normalized form of ``col``.

    Spark SQL has no Unicode normalization, so a small Arrow-batched Python
    function does it. It runs only over the *distinct* values of the column
    (labels and province spellings are a handful), and the result is joined
    back without moving the rows.
    """
    fn = _FORMS[form]
    lookup = (df.select(col).where(F.col(col).isNotNull()).distinct()
              .withColumn(out, fn(F.col(col))))
    return left_join_labels(df, lookup, col)
