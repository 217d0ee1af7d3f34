"""Random sharding by a two-pass external shuffle.

The first pass scatters the records into buckets with a seeded hash; the
number of buckets follows the corpus size, so that one bucket fits in a
task's memory. The second pass shuffles each bucket with Fisher-Yates and
writes it. The buckets one after the other are a random order of the whole
corpus, which is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _scatter_key(docs: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])


def shuffle_into_shards(docs: DataFrame, folder: str, shards: int = 24, seed: int = 20240501,
                        bucket_bytes: int = 32 << 20) -> DataFrame:
    """Write ``docs`` in random order to ``folder/shard=0..`` and return the written table.

    Adds ``shard`` and ``slot`` (0, 1, ... in the shard, its reading order);
    input columns of these names are replaced. The same records, seed and
    sizes give the same order, whatever the partitioning, also when tasks
    are repeated. Null and empty texts are records like others. Records equal
    in every column are interchangeable and all kept. An empty table gives
    an empty result.

    ``bucket_bytes`` bounds the text held by one task. Only the row count of
    each bucket comes to the driver.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    total = docs.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))

    keyed = docs.withColumn("_key", _scatter_key(docs, seed))
    keyed = keyed.withColumn("_bucket", F.pmod("_key", F.lit(buckets)).cast("int"))
    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in keyed.groupBy("_bucket").agg(F.count(F.lit(1))).toLocalIterator():
        counts[bucket] = n
    first = np.concatenate(([0], np.cumsum(counts)))
    rows = int(first[-1])
    small, larger = rows // shards, rows % shards  # the first `larger` shards hold one row more
    cut = larger * (small + 1)

    def shuffled(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        table = table.sort_by("_key")
        n = table.num_rows
        order = np.random.default_rng([seed, bucket]).permutation(n)  # Fisher-Yates
        at = first[bucket] + np.arange(n)
        late = larger + (at - cut) // max(small, 1)
        shard = np.where(at < cut, at // (small + 1), late)
        slot = np.where(at < cut, at % (small + 1), (at - cut) % max(small, 1))
        out = table.take(pa.array(order)).drop_columns(["_key", "_bucket"])
        return (out.append_column("shard", pa.array(shard.astype(np.int32)))
                .append_column("slot", pa.array(slot)))

    schema = docs.limit(0).withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")}).schema
    placed = keyed.groupBy("_bucket").applyInArrow(shuffled, schema)
    placed.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
