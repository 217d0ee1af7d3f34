"""Batches of similar length with the least padding.

Training batches are padded to their longest sequence. The lengths of the
whole corpus are counted in one histogram, dynamic programming picks the
bucket boundaries with the least total padding, and each bucket is cut into
batches of a fixed token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enerlake.session import ensure_checkpoint_dir

#: Rows of a bucket that are numbered together; each such group may end in one partly filled batch.
ROWS_TOGETHER = 200_000


def token_count(text: str = "text") -> Column:
    """Words and single punctuation marks of the whole text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0))


def length_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padding."""
    lengths = np.array(sorted(histogram), dtype=np.int64)
    if not len(lengths):
        return []
    rows = np.concatenate(([0], np.cumsum([histogram[int(x)] for x in lengths]))).astype(np.float64)
    n = len(lengths)
    # cost[j]: padded tokens of the lengths before j in the buckets so far. The
    # tokens themselves are the same for every choice, so least total is least padding.
    cost = np.concatenate(([0.0], np.full(n, np.inf)))
    back = []
    for _ in range(min(buckets, n)):
        new, choice = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        for j in range(1, n + 1):
            options = cost[:j] + lengths[j - 1] * (rows[j] - rows[:j])
            choice[j] = np.argmin(options)
            new[j] = options[choice[j]]
        back.append(choice)
        cost = new
    bounds, j = [], n
    for choice in reversed(back):
        bounds.append(int(lengths[j - 1]))
        j = int(choice[j])
    return bounds[::-1]


def pack_by_length(docs: DataFrame, length: Column | None = None, max_length: int = 2048,
                   buckets: int = 8, token_budget: int = 65_536, seed: int = 17) -> DataFrame:
    """Assign every document to length-bucketed training batches.

    Returns one row per sequence: ``doc_id``, ``piece`` (0, 1, ...: documents
    longer than ``max_length`` are cut into consecutive pieces, none is
    shortened), ``first_token``, ``length``, ``bucket``, ``padded_length``,
    ``batch`` (unique within the bucket) and ``slot`` in the batch. A batch
    holds at most ``token_budget`` padded tokens. Empty and null texts are
    sequences of length 0. ``length`` counts a text's tokens, by default
    words and punctuation marks. Rows that repeat are packed one by one.

    The histogram has at most ``max_length`` + 1 lengths, so the driver's
    part does not grow with the corpus.
    """
    if not 0 < max_length <= token_budget:
        raise ValueError("max_length must be positive and fit in token_budget")
    ensure_checkpoint_dir(docs.sparkSession)
    tokens = (length if length is not None else token_count()).cast("long")
    counted = docs.select("doc_id", tokens.alias("_tokens")).checkpoint()
    last = F.greatest(F.ceil(F.col("_tokens") / max_length), F.lit(1)) - 1
    pieces = (counted.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
              .withColumn("first_token", F.col("piece") * max_length)
              .withColumn("length", F.least(F.col("_tokens") - F.col("first_token"), F.lit(max_length)).cast("int"))
              .drop("_tokens"))
    histogram = dict(pieces.groupBy("length").count().collect())
    bounds = length_boundaries(histogram, buckets) or [max_length]

    edges = np.array(bounds)
    held = np.zeros(len(bounds), dtype=np.int64)
    for size, n in histogram.items():
        held[np.searchsorted(edges, size)] += n
    groups = [max(1, -(-int(n) // ROWS_TOGETHER)) for n in held]
    by_bucket = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("bucket") + 1)

    bucket = sum(((F.col("length") > b).cast("int") for b in bounds[:-1]), F.lit(0))
    placed = (pieces.withColumn("bucket", bucket)
              .withColumn("padded_length", by_bucket(bounds))
              .withColumn("_groups", by_bucket(groups))
              .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "piece", F.monotonically_increasing_id()))
              .withColumn("_group", F.pmod("_order", F.col("_groups"))))
    row = F.row_number().over(Window.partitionBy("bucket", "_group").orderBy("_order")) - 1
    room = F.floor(F.lit(token_budget) / F.greatest(F.col("padded_length"), F.lit(1)))
    return (placed.withColumn("_row", row)
            .select("doc_id", "piece", "first_token", "length", "bucket", "padded_length",
                    (F.floor(F.col("_row") / room) * F.col("_groups") + F.col("_group")).alias("batch"),
                    (F.col("_row") % room).alias("slot")))
