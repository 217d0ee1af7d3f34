"""Rankings: top-k per group and dense category codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enerlake.operators.joins import left_join_labels


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 32,
                    salt_on: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    Two passes keep a hot group from landing whole in one task: rows are
    first ranked within ``(group, salt)``, where the salt is a hash of
    ``salt_on`` (or of the whole row), and only each bucket's top ``k``
    survive; the final ranking sees at most ``k * salt_buckets`` rows per
    group. ``order`` must be total (end with a unique tie-breaker) for the
    result to be deterministic.
    """
    hashed = F.xxhash64(F.col(salt_on)) if salt_on else F.xxhash64(*[F.col(c) for c in df.columns])
    salted = df.withColumn("_salt", F.pmod(hashed, F.lit(salt_buckets)))
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= k)


def category_codes(df: DataFrame, col: str, code_col: str) -> DataFrame:
    """Distinct non-null values of ``col`` with their 0-based rank.

    Values are ordered by Unicode code point (Spark compares UTF-8 bytes,
    which gives the same order). The distinct set of a category column is
    small, so one ordered window over it is cheap; the rows themselves are
    never globally sorted.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return values.withColumn(code_col, (F.dense_rank().over(Window.orderBy(col)) - 1).cast("int"))


def encode_category(df: DataFrame, col: str, code_col: str, codes: DataFrame | None = None) -> DataFrame:
    """Attach ``code_col``: the value's code from ``codes``, or -1 for null.

    When ``codes`` is not given it is computed from ``df`` itself. Passing a
    saved code table keeps codes stable when the data changes.
    """
    if codes is None:
        codes = category_codes(df, col, code_col)
    joined = left_join_labels(df, codes, col)
    return joined.withColumn(code_col, F.coalesce(F.col(code_col), F.lit(-1)).cast("int"))
