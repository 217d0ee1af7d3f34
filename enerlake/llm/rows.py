"""Row selection by id lists of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to this many ids (some 50 MB in a hash table) a list is sent to every executor; longer lists are joined by shuffle.
BROADCAST_IDS = 1_000_000


def among(rows: DataFrame, ids: DataFrame, on: str | list[str], how: str = "left_semi") -> DataFrame:
    """Rows whose key is in ``ids``, or with ``how="left_anti"`` the others.

    ``ids`` is counted first. A short list leaves the rows where they are, so
    that whole texts are not shuffled only to drop most of them.
    """
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, on, how)
