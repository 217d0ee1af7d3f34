"""Left joins: with suffixed column names, and with small label tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerlake.session import ensure_checkpoint_dir

#: Up to this many labels are sent to every executor; longer lists are joined by shuffle.
BROADCAST_LABELS = 100_000


def left_join_suffixed(left: DataFrame, right: DataFrame, on: Sequence[str],
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left equi-join on ``on``; non-key columns on both sides get suffixes.

    Key columns appear once. Join keys use SQL equality, so null keys never
    match. The physical join (broadcast or sort-merge) is left to the planner
    and adaptive execution, which measure the sides at run time.
    """
    shared = set(left.columns) & set(right.columns) - set(on)
    lx = left.withColumnsRenamed({c: c + suffixes[0] for c in shared})
    ry = right.withColumnsRenamed({c: c + suffixes[1] for c in shared})
    return lx.join(ry, on=list(on), how="left")


def left_join_labels(df: DataFrame, labels: DataFrame, on: str) -> DataFrame:
    """Left join with a table of distinct labels.

    The labels are worked out and counted first. As long as they are few, the
    rows stay where they are; shuffled by label, they would meet in a few tasks.
    """
    ensure_checkpoint_dir(df.sparkSession)
    labels = labels.withColumnRenamed(on, "_label").checkpoint()
    few = labels.count() <= BROADCAST_LABELS
    return df.join(F.broadcast(labels) if few else labels, F.col(on) == F.col("_label"), "left").drop("_label")
