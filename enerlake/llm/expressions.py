"""Column expressions shared by the text jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once per row, however often it is used.

    Inside higher-order functions Spark would otherwise evaluate an inlined
    expression again for every array element.
    """
    return F.get(F.transform(F.array(value), then), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def text_key(text: str = "text") -> Column:
    """Tells rows that share a ``doc_id`` but not their text apart."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def other_side(rows: DataFrame) -> DataFrame:
    """``rows`` with its document key renamed, to be joined with ``same_document``."""
    return rows.withColumnsRenamed({"doc_id": "_doc", "text_key": "_text"})


def same_document(key: Column | None = None) -> Column:
    """Join condition between ``doc_id``, ``text_key`` (or ``key``) and an ``other_side``; null ids match each other."""
    own = F.col("text_key") if key is None else key
    return F.col("doc_id").eqNullSafe(F.col("_doc")) & (own == F.col("_text"))
