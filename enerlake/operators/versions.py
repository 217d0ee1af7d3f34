"""One version per key: latest wins (upsert) or first wins (insert-if-absent).

Both are expressed as a grouped ``max``/``min`` of a struct whose leading
fields are the ordering columns and whose trailing fields carry the rest of
the row. Struct ordering compares field by field with nulls lowest, so the
aggregate picks exactly the row the ordering names. Unlike a
``row_number()`` window, this aggregate combines partially on the map side:
a key that holds a third of all rows still ships one struct per task to the
reducer, never the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("_v")
    picked = df.groupBy(*keys).agg(agg(packed).alias("_v"))
    return picked.select(*[F.col(k) for k in keys],
                         *[F.col("_v")[c].alias(c) for c in df.columns if c not in keys])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   drop_null_keys: bool = True) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order`` (nulls lowest).

    Columns not in ``order`` break any remaining ties, so the result does not
    depend on arrival order, and loading the same rows twice changes nothing.
    """
    if drop_null_keys:
        df = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    out = _pick(df, keys, order, F.max)
    return out.select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, per key, the row that is least by ``order`` (first write wins)."""
    return _pick(df, keys, order, F.min).select(*df.columns)
